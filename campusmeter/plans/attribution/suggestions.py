"""Generate suggestions for staff to review where no rule matches. Rules and assignments are never modified."""

from __future__ import annotations

from itertools import starmap
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import zero_if_null
from campusmeter.operators.joins import skew_join
from campusmeter.plans.attribution.people import (
    normalise_department,
    with_department_faculty,
)
from campusmeter.settings import NAMED_FACULTIES
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.cluster_exports import parse_roster
from campusmeter.sources.rules import Rules
from campusmeter.sources.tables import read_table, read_tables

MAX_EDIT_DISTANCE = 3

# Project ids are hexadecimal, so matching a last digit of 0-3 holds out a quarter of the labelled projects.
_HOLDOUT_ID_PATTERN = r"[0-3]\z"
_MODEL_TABLE = "project_faculty_model"
# Sentinel token added once per project, so its counts give the number of training projects per faculty.
_ALL_PROJECTS_TOKEN = ""


def with_nearest_alias(departments: DataFrame, rules: Rules) -> DataFrame:
    """Add the nearest alias within ``MAX_EDIT_DISTANCE`` of each ``department``, with its faculty and distance.

    Each alias is split into ``MAX_EDIT_DISTANCE + 1`` segments, so any match must contain at least one
    segment unchanged and near its original offset. Using segments as blocking keys avoids comparing
    every pair. Ties go to the lowest ``lookup_id``.
    """

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(
                F.col("length") * (F.col("number") + step) / (MAX_EDIT_DISTANCE + 1)
            )
            for step in (0, 1)
        )
        return F.substring(
            text_col, F.greatest(start + shift, F.lit(0)) + 1, end - start
        )

    def explode_edit_range(centre: Column) -> Column:
        return F.explode(
            F.sequence(centre - MAX_EDIT_DISTANCE, centre + MAX_EDIT_DISTANCE)
        )

    segment_index = F.explode(F.sequence(F.lit(0), F.lit(MAX_EDIT_DISTANCE)))
    join_keys = ["length", "number", "piece"]
    aliases = rules.department_alias.withColumn("length", F.length("code")).withColumn(
        "number", segment_index
    )
    probes = (
        departments.select(
            "department", explode_edit_range(F.length("department")).alias("length")
        )
        .withColumn("number", segment_index)
        .withColumn("shift", explode_edit_range(F.lit(0)))
        .select(
            "department",
            "length",
            "number",
            extract_segment("department", F.col("shift")).alias("piece"),
        )
    )
    pairs = skew_join(
        probes,
        aliases.withColumn("piece", extract_segment("code", F.lit(0))),
        join_keys,
        "inner",
    )
    matches = pairs.withColumn(
        "distance", F.levenshtein("department", "code", MAX_EDIT_DISTANCE)
    ).filter("distance >= 0")
    nearest = matches.groupBy("department").agg(
        F.min(F.struct("distance", "lookup_id", "code", "label")).alias("best")
    )
    return departments.join(nearest, "department", "left").selectExpr(
        *departments.columns,
        "best.code AS nearest_alias",
        "best.label AS faculty",
        "best.distance",
    )


def department_alias_suggestions(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Report department names that match no rule, with their occurrence count and nearest alias."""
    accounts, files, lookups = read_tables(
        spark, source, "user_accounts", "saved_files", "site_lookups"
    )
    rules = Rules.load(lookups)
    result_store = Store(spark, store)
    raw_names = (
        accounts.filter("service = 'hpc'")
        .select("department")
        .union(parse_roster(files).select("department"))
    )
    counts = raw_names.groupBy(
        normalise_department("department").alias("department")
    ).agg(F.count("*").alias("occurrences"))
    unmatched = with_department_faculty(counts, rules).filter(
        "matched_by = 'none' AND department <> ''"
    )
    nearest = with_nearest_alias(materialise(unmatched.select(*counts.columns)), rules)
    suggestions = result_store.save("department_alias_suggestions", nearest)
    result_store.exports.csv(
        "department_alias_suggestions",
        suggestions,
        [F.desc("occurrences"), "department"],
    )
    return suggestions


def build_project_examples(projects: DataFrame) -> DataFrame:
    """Return each non-trial project's tokens (``words``), manual label (``faculty``) and dataset split (``role``)."""
    faculty = F.when(
        F.col("assigned_faculty").isin(*NAMED_FACULTIES), F.col("assigned_faculty")
    )
    split = (
        F.when(faculty.isNull(), "unlabelled")
        .when(F.col("id").rlike(_HOLDOUT_ID_PATTERN), "test")
        .otherwise("train")
    )
    tokens = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "display_name", "description")), F.lit(r"\p{L}+"), 0
    )
    return projects.filter("NOT personal").select(
        F.col("id").alias("project_id"),
        split.alias("role"),
        faculty.alias("faculty"),
        tokens.alias("words"),
    )


def train_faculty_model(train_df: DataFrame) -> DataFrame:
    """Train a naive Bayes model, returned as one row per ``word`` with its ``counts`` for each named faculty."""
    tokens = train_df.select(
        "faculty", F.explode(F.array_append("words", _ALL_PROJECTS_TOKEN)).alias("word")
    )
    counts = F.array(
        *(F.count_if(F.col("faculty") == faculty) for faculty in NAMED_FACULTIES)
    )
    return tokens.groupBy("word").agg(counts.alias("counts"))


def predict_faculties(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_faculty`` and ``confidence``. Both are null if the model had no training data.

    Uses Laplace (add-one) smoothing and ignores out-of-vocabulary words. Ties go to the first faculty.
    """
    is_word = F.col("word") != _ALL_PROJECTS_TOKEN

    def sum_counts(condition: Column) -> Column:
        return F.array(
            *(
                F.sum(F.when(condition, F.get("counts", index)))
                for index in range(len(NAMED_FACULTIES))
            )
        )

    vocab_size, project_counts, word_counts = model.agg(
        F.count_if(is_word), sum_counts(~is_word), sum_counts(is_word)
    ).first()
    class_indices = {
        faculty: index
        for index, faculty in enumerate(NAMED_FACULTIES)
        if project_counts[index]
    }
    if not class_indices:
        return examples.selectExpr(
            "*", "string(NULL) AS predicted_faculty", "double(NULL) AS confidence"
        )

    tokens = skew_join(
        examples.select("project_id", F.explode("words").alias("word")),
        model,
        "word",
        "inner",
    )
    # Cast to decimal so the sums are deterministic regardless of row order.
    log_counts = {
        name: F.log1p(F.get("counts", index)).cast("decimal(14,12)")
        for name, index in class_indices.items()
    }
    log_count_sums = (F.sum(value).alias(name) for name, value in log_counts.items())
    token_stats = tokens.groupBy("project_id").agg(
        F.count("*").alias("known"), *log_count_sums
    )

    def compute_log_score(faculty: str, index: int) -> Column:
        log_denom = log(max((word_counts[index] or 0) + vocab_size, 1))
        return (
            log(project_counts[index] + 1)
            + zero_if_null(faculty).cast("double")
            - zero_if_null("known") * log_denom
        )

    log_scores = F.array(*starmap(compute_log_score, class_indices.items()))
    max_score = F.array_max("odds")
    scored = examples.join(token_stats, "project_id", "left").withColumn(
        "odds", log_scores
    )
    return scored.select(
        *examples.columns,
        F.element_at(
            F.lit(list(class_indices)), F.array_position("odds", max_score).cast("int")
        ).alias("predicted_faculty"),
        (
            1
            / F.aggregate(
                "odds", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
            )
        ).alias("confidence"),
    )


def evaluate_against_baseline(predictions: DataFrame) -> DataFrame:
    """Compute test-set accuracy for the model and for a majority-class baseline."""
    is_test = F.col("role") == "test"
    per_faculty = predictions.groupBy("faculty").agg(
        F.count_if(F.col("role") == "train").alias("trained"),
        F.count_if(is_test).alias("tested"),
        F.count_if(is_test & (F.col("predicted_faculty") == F.col("faculty"))).alias(
            "correct"
        ),
    )
    baseline_correct = F.min_by("tested", F.struct(-F.col("trained"), "faculty"))
    return per_faculty.agg(
        F.sum("trained").alias("training_rows"),
        F.sum("tested").alias("test_rows"),
        F.try_divide(F.sum("correct"), F.sum("tested")).alias("accuracy"),
        F.try_divide(baseline_correct, F.sum("tested")).alias("baseline_accuracy"),
    )


def learn_project_faculty(
    spark: SparkSession, source: str, *, store: str | None = None, retrain: bool = True
) -> DataFrame:
    """Predict each project's faculty from its name and description, using a model trained on manual assignments.

    If ``retrain`` is false, score with the model saved in the store by a previous run.
    """
    examples = build_project_examples(read_table(spark, source, "projects"))
    result_store = Store(spark, store)
    if retrain:
        result_store.save(
            _MODEL_TABLE, train_faculty_model(examples.filter("role = 'train'"))
        )
    scored = predict_faculties(examples, result_store.read(_MODEL_TABLE)).drop("words")
    predictions = result_store.save("project_faculty_suggestions", scored)
    result_store.save(
        "project_faculty_accuracy", evaluate_against_baseline(predictions)
    )
    return predictions.drop("faculty")
