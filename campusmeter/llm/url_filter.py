"""URL filtering. Rules are indexed by their rarest literal token, so each URL is only tested against candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.frames import AliasedTable, ascii_lower
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

RULE_SCHEMA = "kind string, action string, rule string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[a-z0-9]+"
# A rule token is only guaranteed to match a whole URL token if it has literal separators on both sides.
_ENCLOSED_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Catch-all join key, added to every URL and used for rules that have no indexable token.
_ANY_URL = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end. Empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``rule_kind``, and a ``verdict`` to each row.

    ``rules`` may be of any size and must follow ``RULE_SCHEMA``. The verdict is the best matching
    rule's ``action``, or ``default`` if no rule matches. There are two kinds of rule:

    - ``site``, such as ``example.org/en/``: matches that host and its subdomains if the URL's path
      starts with the rule's path. Only the path is case-sensitive.
    - ``pattern``, such as ``/banner/*^ad^``: matches anywhere in the URL, ignoring ASCII case. ``*``
      matches any text, and ``^`` matches the end of the URL or one non-alphanumeric character.

    Site rules take precedence over patterns, then longer rules over shorter ones. Ties go to ``allow``,
    then to the rule that sorts last. Rules with a null or empty field or an unknown kind are ignored.

    A URL that is null or lacks ``://`` has an empty host and path, so only a pattern can match it. Long
    URLs are not truncated. Duplicate rows each get a verdict, and empty input produces empty output.
    Existing columns are preserved unless an added column has the same name.
    """
    source = AliasedTable(pages)
    pages_df = source.rows.withColumn("address", F.coalesce(source[url], F.lit("")))
    lowercase_url = ascii_lower("address")
    tokens = F.array_union(
        F.regexp_extract_all(lowercase_url, F.lit(_TOKEN), 0), F.array(F.lit(_ANY_URL))
    )
    url_tokens = (
        pages_df.select("address").distinct().withColumn("token", F.explode(tokens))
    )

    candidates = skew_join(
        url_tokens, index_rules(rules, url_tokens.select("token")), "token", "inner"
    )
    is_site = F.col("kind") == "site"
    target = F.when(
        is_site, F.concat(url_host("address"), url_path("address"))
    ).otherwise(lowercase_url)
    precedence = F.struct(
        is_site, F.length("rule"), F.col("action") == "allow", "rule", "kind", "action"
    )
    best_rules = (
        candidates.filter(F.regexp_like(target, "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("won"))
    )

    new_cols = {
        "host": url_host("address"),
        "path": url_path("address"),
        "rule": F.col("won.rule"),
        "verdict": F.coalesce("won.action", F.lit(default)),
        "rule_kind": F.col("won.kind"),
    }
    return source.restore(
        skew_join(pages_df, materialise(best_rules), "address").withColumns(new_cols),
        *new_cols,
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return the distinct valid rules, each with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    valid = rules.select("kind", "action", "rule").filter(
        "kind IN ('site', 'pattern') AND action <> '' AND rule <> ''"
    )
    host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    site = F.struct(
        F.concat(
            F.lit("."), host, F.when(path == "", "/").otherwise(ascii_lower(path))
        ).alias("literals"),
        F.concat(
            F.lit(r"^([^/]*\.)?"),
            _escape_regex(host),
            F.lit(r"(?=/|\z)"),
            _escape_regex(path),
        ).alias("regex"),
    )
    escaped = F.replace(
        _escape_regex(ascii_lower("rule"), spared="*^"),
        F.lit("^"),
        F.lit(r"([^a-z0-9]|\z)"),
    )
    pattern = F.struct(
        ascii_lower("rule").alias("literals"),
        # Each segment between wildcards is an atomic group taking its first match, to avoid catastrophic backtracking.
        F.concat(
            F.lit("(?s)^(?>.*?"),
            F.replace(escaped, F.lit("*"), F.lit(")(?>.*?")),
            F.lit(")"),
        ).alias("regex"),
    )
    compiled = valid.distinct().withColumn(
        "parts", F.when(F.col("kind") == "site", site).otherwise(pattern)
    )
    tokens = F.regexp_extract_all("parts.literals", F.lit(_ENCLOSED_TOKEN), 0)
    exploded = compiled.select(
        "kind", "action", "rule", "parts.regex", F.explode_outer(tokens).alias("token")
    )
    rule_tokens = materialise(exploded.fillna({"token": _ANY_URL}))
    token_counts = materialise(
        url_tokens.groupBy("token").count().join(rule_tokens, "token", "left_semi")
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    with_counts = skew_join(rule_tokens, token_counts, "token")
    return materialise(
        with_counts.groupBy("kind", "action", "rule", "regex").agg(
            rarest_token.alias("token")
        )
    )


def _escape_regex(text: Column, spared: str = "") -> Column:
    """Escape ``text`` for literal matching in a regex, leaving the characters in ``spared`` unescaped."""
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^a{spared}]]", r"\\$0")
