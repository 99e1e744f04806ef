"""Classify text using rule tables, at a cost that is nearly independent of the number of rules.

A rule is a row of ``code``, ``label`` and ``lookup_id``. Each match type is rewritten as an equi-join,
so a text is compared only with candidate rules. If several match, the lowest ``lookup_id`` takes precedence.
Each function adds that rule's label as the ``into`` column, which is null if no rule matches or the text is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.functions.text import parse_unsigned_int
from campusmeter.operators.joins import skew_join
from campusmeter.operators.latest import prefer_lowest
from campusmeter.sinks.scratch import materialise

# A substring rule is indexed by one of its n-grams of this length, or by its whole code if that is shorter.
_NGRAM_LENGTH = 4
_BAND_DIGITS = 3


def label_by_fragment(
    rows: DataFrame, text: str, rules: DataFrame, into: str
) -> DataFrame:
    """Label rows by the first rule whose code is a literal substring of the text, looking up each text only once."""
    texts_df = _get_distinct_texts(rows, text).withColumn(
        "text_hash", F.xxhash64("text")
    )
    matches_df = (
        find_fragment_candidates(texts_df, rules)
        .join(texts_df, "text_hash")
        .filter(F.col("text").contains(F.col("code")))
    )
    return _with_first_label(rows, text, matches_df, into)


def find_fragment_candidates(texts_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each ``text_hash`` with the rules indexed by any of the text's n-grams.

    Each rule is indexed by the n-gram it shares with the fewest other rules, so a word common to
    many rules does not make them all candidates.
    """
    code = F.col("code")
    code_ngrams = F.when(F.length(code) <= _NGRAM_LENGTH, F.array(code)).otherwise(
        _extract_ngrams(code, _NGRAM_LENGTH)
    )
    ngram_frequency = F.count("*").over(Window.partitionBy("gram"))
    index_df = (
        rules.withColumn("gram", F.explode(code_ngrams))
        .withColumn("sharers", ngram_frequency)
        .groupBy(*rules.columns)
        .agg(F.min_by("gram", F.struct("sharers", "gram")).alias("gram"))
    )
    text_ngrams = F.concat(
        F.lit([""]),
        *(_extract_ngrams(F.col("text"), n) for n in range(1, _NGRAM_LENGTH + 1)),
    )
    return skew_join(
        texts_df.select("text_hash", F.explode(text_ngrams).alias("gram")),
        index_df,
        "gram",
        "inner",
    )


def _extract_ngrams(text: Column, length: int) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
    )


def label_by_prefix(
    rows: DataFrame, text: str, rules: DataFrame, into: str
) -> DataFrame:
    """Label rows by the first rule whose code is a prefix of the text, rather than by the longest match."""
    code_lengths = rules.agg(F.collect_set(F.length("code"))).scalar()
    prefixes_df = (
        _get_distinct_texts(rows, text)
        .withColumn("lengths", code_lengths)
        .selectExpr("text", "explode(lengths) AS n")
    )
    matches_df = skew_join(
        prefixes_df.selectExpr("text", "left(text, n) AS code"), rules, "code", "inner"
    )
    return _with_first_label(rows, text, matches_df, into)


def label_by_band(
    rows: DataFrame, number: str, rules: DataFrame, into: str
) -> DataFrame:
    """Label rows by the band containing the number's first three digits.

    Each band ranges from its own code up to the next band's. The label is null if the number
    does not start with three digits or is below the lowest band.
    """
    lower_bound = parse_unsigned_int(F.col("code"), _BAND_DIGITS)
    exploded_df = rules.withColumn(
        "digits", F.explode(F.sequence(lower_bound, F.lit(10**_BAND_DIGITS - 1)))
    )
    # Safe to broadcast: at most 1,000 rows, regardless of the number of bands.
    bands_df = exploded_df.groupBy(
        F.lpad("digits", _BAND_DIGITS, "0").alias("_digits")
    ).agg(
        F.max_by("label", F.struct(lower_bound, prefer_lowest("lookup_id"))).alias(into)
    )
    in_band = F.left(number, F.lit(_BAND_DIGITS)) == F.col("_digits")
    return rows.join(F.broadcast(bands_df), in_band, "left").drop("_digits")


def _get_distinct_texts(rows: DataFrame, text: str) -> DataFrame:
    return rows.select(F.col(text).alias("text")).dropna().distinct()


def _with_first_label(
    rows: DataFrame, text: str, matches_df: DataFrame, into: str
) -> DataFrame:
    labels_df = matches_df.groupBy(F.col("text").alias(text)).agg(
        F.min_by("label", "lookup_id").alias(into)
    )
    return skew_join(rows, materialise(labels_df), text).select(*rows.columns, into)
