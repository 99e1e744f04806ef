"""Free capacity: how many more instances of a given memory size each home cell could have launched."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.text import map_code_to_label
from campusmeter.functions.times import (
    epoch_seconds,
    timestamp_literal,
    subtract_months,
)
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.parsed import save_parsed
from campusmeter.sinks.store import Store
from campusmeter.sources.responses import (
    parse_metric_documents,
    parse_metric_csv,
    parse_metric_json,
    parse_sample_time,
    parse_sample_value,
)
from campusmeter.sources.saved_files import with_parsed_columns
from campusmeter.sources.tables import read_table

# Maps each home cell's name in the metrics to its chart title.
CELL_TITLES = {
    "home1": "Home 1",
    "home2": "Home 2",
    "home3": "Home 3",
    "private": "Private",
}

# Each chart series starts with a zero-valued anchor point this many seconds before its first sample.
ANCHOR_LEAD_SECONDS = 1000

_LOOK_BACK_MONTHS = {"year": 12, "sixMonths": 6, "threeMonths": 3}


def get_look_back_start(now: datetime, look_back: str) -> datetime:
    """Return the start of the look-back window. ``oneMonth`` is 31 days; longer windows use calendar months."""
    if look_back == "oneMonth":
        return now - timedelta(days=31)
    if look_back not in _LOOK_BACK_MONTHS:
        raise ValueError(
            f"the look-back must be oneMonth, {', '.join(_LOOK_BACK_MONTHS)}, not {look_back!r}"
        )
    return subtract_months(now, _LOOK_BACK_MONTHS[look_back])


def series_key(memory_mb: int, titles: Mapping[str, str]) -> Column:
    """Map ``target`` to a cell title if it is that cell's capacity metric for ``memory_mb``, otherwise to null."""
    return map_code_to_label(
        "target",
        {f"cell.{cell}.capacity_{memory_mb}": title for cell, title in titles.items()},
    )


def build_chart_points(series: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the series with samples in the range, adding ``points``: the anchor followed by the non-null samples."""
    start_epoch = epoch_seconds(start)
    end_epoch = epoch_seconds(end)
    in_range = F.filter(
        "datapoints",
        lambda point: parse_sample_time(point).between(start_epoch, end_epoch),
    )
    samples = F.transform(
        in_range,
        lambda point: F.struct(
            parse_sample_time(point).alias("epoch_s"),
            parse_sample_value(point).alias("value"),
        ),
    )
    anchor = F.expr(
        f"named_struct('epoch_s', samples[0].epoch_s - {ANCHOR_LEAD_SECONDS}, 'value', 0D)"
    )
    points = F.concat(
        F.array(anchor), F.filter("samples", lambda sample: sample["value"].isNotNull())
    )
    return (
        with_parsed_columns(series, samples=samples)
        .filter("array_size(samples) > 0")
        .withColumn("points", points)
    )


def _format_responses(charts: DataFrame) -> DataFrame:
    """Return one row per file, with each series in charting library format: ``key`` and ``[value, time]`` pairs."""
    pairs = F.expr(
        "transform(points, point -> array(CAST(point.value AS variant), CAST(point.epoch_s AS variant)))"
    )
    series = F.collect_list(
        F.struct("series_pos", F.col("series_key").alias("key"), pairs.alias("values"))
    )
    sorted_series = F.array_sort(
        series, lambda left, right: left["series_pos"] - right["series_pos"]
    )
    output_series = F.transform(sorted_series, lambda x: x.dropFields("series_pos"))
    return charts.groupBy("file_id").agg(output_series.alias("series"))


def read_metric_json(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Parse saved JSON metric responses into one typed row per sample. Unparseable responses are recorded."""
    samples = parse_metric_json(read_table(spark, source, "saved_files")).drop(
        "saved_at"
    )
    return save_parsed(Store(spark, store), "metric_json", samples)


def read_metric_csv(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Parse saved CSV metric responses into one typed row per non-null sample. Malformed lines are quarantined."""
    lines = parse_metric_csv(read_table(spark, source, "saved_files"))
    return save_parsed(Store(spark, store), "metric_csv", lines)


def capacity_series_json(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    memory_mb: int = 768,
    look_back: str = "year",
    titles: Mapping[str, str] = CELL_TITLES,
) -> DataFrame:
    """Export the home cells' free capacity as JSON chart series. Null samples are dropped rather than filled."""
    documents = parse_metric_documents(read_table(spark, source, "saved_files"))
    exploded = documents.select(
        "file_id", F.posexplode_outer("document").alias("series_pos", "series")
    )
    series = exploded.select("file_id", "series_pos", "series.*").withColumn(
        "series_key", series_key(memory_mb, titles)
    )
    capacity_series = series.filter("series_key IS NOT NULL")
    cleaned = build_chart_points(
        capacity_series, get_look_back_start(settings.now, look_back), settings.now
    )
    result_store = Store(spark, store)
    charts = result_store.save(
        "capacity_charts",
        cleaned.select("file_id", "series_pos", "series_key", "points"),
    )
    result_store.exports.json("capacity_series_json", _format_responses(charts))
    points = charts.select("*", F.posexplode("points").alias("position", "point"))
    return points.select("file_id", "series_pos", "position", "series_key", "point.*")


def capacity_series_csv(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    memory_mb: int = 768,
    look_back: str = "oneMonth",
    titles: Mapping[str, str] = CELL_TITLES,
) -> DataFrame:
    """Export the home cells' non-null free capacity samples as a headerless CSV. Malformed lines are quarantined."""
    lines = parse_metric_csv(read_table(spark, source, "saved_files"))
    in_range = F.col("sampled_at").between(
        timestamp_literal(get_look_back_start(settings.now, look_back)),
        timestamp_literal(settings.now),
    )
    keyed = lines.withColumn("series_key", series_key(memory_mb, titles))
    filtered = keyed.filter(
        F.isnotnull("reason") | (F.isnotnull("series_key") & in_range)
    )
    result_store = Store(spark, store)
    samples = save_parsed(result_store, "capacity_series", filtered).select(
        "file_id", "line_no", "series_key", "sampled_at", "value"
    )
    export_df = samples.select("series_key", "sampled_at", "value")
    result_store.exports.csv(
        "capacity_series_csv", export_df, export_df.columns, header=False
    )
    return samples
