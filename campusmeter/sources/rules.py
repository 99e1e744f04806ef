"""The site's classification rules, which staff maintain as rows of ``site_lookups``."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXACT_MATCH_KINDS = ("department_alias", "login_override")


@dataclass(frozen=True)
class Rules:
    """One lookup table per rule kind, each with ``code``, ``label`` and ``lookup_id`` columns."""

    department_alias: DataFrame
    login_override: DataFrame
    department_contains: DataFrame
    department_band: DataFrame
    research_prefix: DataFrame

    @classmethod
    def load(cls, lookups_df: DataFrame) -> Rules:
        """Load rules by kind. Exact-match rules are deduplicated by ``code``, keeping the lowest ``lookup_id``."""

        def select_rules(kind: str) -> DataFrame:
            rules_df = lookups_df.filter(F.col("kind") == kind).select(
                "code", "label", "lookup_id"
            )
            first_rule_aggs = [
                F.min_by("label", "lookup_id").alias("label"),
                F.min("lookup_id").alias("lookup_id"),
            ]
            return (
                rules_df.groupBy("code").agg(*first_rule_aggs)
                if kind in _EXACT_MATCH_KINDS
                else rules_df
            )

        return cls(*(select_rules(field.name) for field in fields(cls)))
