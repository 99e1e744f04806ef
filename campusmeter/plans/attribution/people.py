"""Attribute people to faculties using the directory or their free-text department name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.text import empty_if_null, trim_blanks
from campusmeter.operators.joins import skew_join
from campusmeter.operators.rule_joins import label_by_band, label_by_fragment
from campusmeter.settings import DEFAULTS, EXTERNAL, UNKNOWN, Settings
from campusmeter.sources.rules import Rules
from campusmeter.sources.tables import read_tables


class Directory:
    """Resolves email addresses by joining to the directory snapshot, avoiding a lookup call per person."""

    def __init__(self, entries: DataFrame, rules: Rules, settings: Settings = DEFAULTS):
        self.entries = entries
        self.rules = rules
        self.settings = settings
        self._listings = _listings(entries, rules)

    def resolve(
        self, df: DataFrame, email_col: str, output_col: str = "person"
    ) -> DataFrame:
        """Add a struct of ``faculty``, ``faculties`` and ``display_name`` for the address in ``email_col``.

        Blank addresses and university addresses with no faculty in the directory resolve to Unknown.
        All other institutions resolve to External. ``faculty`` is the first listed, not the most common.
        """
        is_internal = is_university_address(email_col, self.settings)
        is_external = ~is_internal & F.col(email_col).rlike(r"(?U)\S")
        faculties = F.coalesce(
            "listed_faculties",
            F.array(F.when(is_external, EXTERNAL).otherwise(UNKNOWN)),
        )
        person = F.struct(
            faculties[0].alias("faculty"),
            faculties.alias("faculties"),
            F.col("listed_name").alias("display_name"),
        )
        with_join_key = df.withColumn(
            "listed_address", F.when(is_internal, F.lower(email_col))
        )
        # External and blank addresses all have a null join key, which skew_join spreads like any other hot key.
        return skew_join(with_join_key, self._listings, "listed_address").select(
            *df.columns, person.alias(output_col)
        )

    def resolve_either(
        self,
        df: DataFrame,
        email_col: str,
        fallback_col: str,
        *,
        any_faculty: bool = False,
    ) -> DataFrame:
        """Add the ``person`` struct for ``email_col``, or for ``fallback_col`` if the faculty is Unknown.

        With ``any_faculty``, fall back only if all of the primary person's faculties are Unknown.
        """
        if any_faculty:
            has_faculty = F.exists(
                "first_choice.faculties", lambda faculty: faculty != UNKNOWN
            )
        else:
            has_faculty = F.col("first_choice.faculty") != UNKNOWN
        resolved = self.resolve(
            self.resolve(df, email_col, "first_choice"), fallback_col, "second_choice"
        )
        person = F.when(has_faculty, F.col("first_choice")).otherwise(
            F.col("second_choice")
        )
        return resolved.select(*df.columns, person.alias("person"))


def _listings(entries: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate entries to one row per address, deduplicating faculties first to keep the collected lists small."""
    display_name = F.get(F.array_compact("display_names"), 0)
    department_numbers = entries.filter("mail IS NOT NULL").select(
        F.lower("mail").alias("listed_address"),
        "entry_id",
        F.when(
            display_name.isNotNull(), F.struct("entry_id", display_name.alias("name"))
        ).alias("naming"),
        F.posexplode_outer("department_numbers").alias("position", "number"),
    )
    per_faculty = (
        label_by_band(department_numbers, "number", rules.department_band, "faculty")
        .groupBy("listed_address", "faculty")
        .agg(
            F.min(F.struct("entry_id", "position")).alias("first_seen"),
            F.min("naming").alias("naming"),
        )
    )
    sorted_faculties = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("faculty"), F.struct("first_seen", "faculty"))
        )
    )
    return per_faculty.groupBy("listed_address").agg(
        F.when(F.count("faculty") > 0, sorted_faculties["faculty"]).alias(
            "listed_faculties"
        ),
        F.min("naming")["name"].alias("listed_name"),
    )


def read_with_directory(
    spark: SparkSession, source: str, settings: Settings, *table_names: str
) -> list:
    """Return the named source tables, followed by the source's ``Directory``."""
    *tables, entries, lookups = read_tables(
        spark, source, *table_names, "directory_entries", "site_lookups"
    )
    return [*tables, Directory(entries, Rules.load(lookups), settings)]


def is_university_address(email: Column | str, settings: Settings) -> Column:
    """Check whether an email address belongs to the university rather than an affiliate or external organisation."""
    return empty_if_null(email).contains(settings.own_address_marker)


def normalise_department(department: Column | str) -> Column:
    """Trim and lowercase a free-text department name for matching against the rules."""
    return F.lower(trim_blanks(department))


def with_department_faculty(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``text_faculty`` for the ``department`` column, and ``matched_by`` (alias, fragment or none)."""
    aliases = rules.department_alias.selectExpr(
        "code AS department_text", "label AS by_alias"
    )
    matched_by = (
        F.when(F.isnotnull("by_alias"), "alias")
        .when(F.isnotnull("by_fragment"), "fragment")
        .otherwise("none")
    )
    faculty = F.coalesce("by_alias", "by_fragment", F.lit(UNKNOWN))
    normalised = df.withColumn("department_text", normalise_department("department"))
    labelled = label_by_fragment(
        normalised, "department_text", rules.department_contains, "by_fragment"
    )
    joined = skew_join(labelled, aliases, "department_text")
    return joined.select(
        *df.columns, faculty.alias("text_faculty"), matched_by.alias("matched_by")
    )


def resolve_people(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each account's faculties and display name in the directory."""
    accounts, directory = read_with_directory(spark, source, settings, "user_accounts")
    return directory.resolve(accounts, "email").selectExpr("id AS user_id", "person.*")


def classify_departments(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each cluster account's department to a faculty. Non-university accounts are always External."""
    accounts, lookups = read_tables(spark, source, "user_accounts", "site_lookups")
    faculty = F.when(
        is_university_address("email", settings), F.col("text_faculty")
    ).otherwise(EXTERNAL)
    classified = with_department_faculty(
        accounts.filter("service = 'hpc'"), Rules.load(lookups)
    )
    return classified.select(
        F.col("id").alias("user_id"),
        "text_faculty",
        "matched_by",
        faculty.alias("faculty"),
    )
