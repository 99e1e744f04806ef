"""Tests for URL filters, verified by evaluating every rule against every URL. All URLs are synthetic."""

import re
from collections import Counter
from random import Random

from campusmeter.llm.definitions import URL_VERDICTS_SQL
from campusmeter.llm.queries import url_verdicts
from campusmeter.llm.url_filter import RULE_SCHEMA, index_rules, evaluate_urls
from tests.llm.corpus import (
    sort_rows,
    lower,
    connect_sample_tables,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    create_dataframe,
    collect_sorted_rows,
    get_sample_source,
)

PAGES_SCHEMA = "page_id long, url string"
WILDCARDS = {"*": ".*", "^": r"([^a-z0-9]|\Z)"}


def reference_url_classification(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")

    def matches_rule(kind: str, rule: str) -> bool:
        if kind == "site":
            domain, slash, path_prefix = rule.partition("/")
            return f".{host}".endswith(f".{lower(domain)}") and path.startswith(
                slash + path_prefix
            )
        regex = "".join(
            WILDCARDS.get(char) or re.escape(char) for char in lower(rule.strip("*"))
        )
        return bool(re.search(regex, lower(url or ""), re.DOTALL))

    matches = [
        (kind == "site", len(rule), action == "allow", rule, action)
        for kind, action, rule in rules
        if matches_rule(kind, rule)
    ]
    return host, path, *(max(matches)[3:] if matches else (None, "review"))


def test_indexed_rule_lookup_matches_reference(spark):
    rng = Random(2)

    def generate_string(fragments: list[str], max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    def generate_site() -> str:
        host = generate_string(["a.", "ab.", "B.", "é."], 2) + rng.choice(
            ["org", "com"]
        )
        return host + generate_string(["/", "/en", "1", "", "/E+"], 3)

    rules = [
        ("site", rng.choice(["allow", "block"]), generate_site()) for _ in range(25)
    ]
    patterns = [
        generate_string([*"*^/.(\\?", "en", "ab", "1"], 4) + "1" for _ in range(40)
    ]
    rules += [
        ("pattern", rng.choice(["allow", "block"]), pattern) for pattern in patterns
    ]
    prefixes, suffixes = ["http://", "://", "", "x://u@"], ["", "?q=/en/", "#1", "\n"]
    urls = [
        rng.choice(prefixes) + generate_site() + rng.choice(suffixes)
        for _ in range(2000)
    ]
    urls += [None, "", "http://", "http://a.org/" + "x" * 200_000 + "/en.1"]
    rows = [*enumerate(urls), (None, urls[0]), (0, urls[0])]
    invalid_rules = [
        (None, "block", "org/"),
        ("site", None, "org/"),
        ("site", "block", None),
        ("pattern", "block", ""),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, PAGES_SCHEMA, rows), "host", "token"
    )
    verdicts_df = evaluate_urls(
        pages_df,
        create_dataframe(spark, RULE_SCHEMA, [*rules, *rules[:3], *invalid_rules]),
        default="review",
    )
    expected = sort_rows(
        (page_id, *reference_url_classification(url, rules)) for page_id, url in rows
    )
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert len({row[3] for row in expected}) > 15


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules = [("site", "block", "shop.example.org/en/rare")]
    rules += [("pattern", "block", "rare*/en/"), ("pattern", "block", "ads")]
    tokens_df = create_dataframe(
        spark,
        "token string",
        zip(Counter(shop=5, example=90, org=70, en=40, rare=1).elements()),
    )
    indexed_rules = collect_sorted_rows(
        index_rules(create_dataframe(spark, RULE_SCHEMA, rules), tokens_df),
        "rule",
        "token",
    )
    assert indexed_rules == [
        ("ads", ""),
        ("rare*/en/", "en"),
        ("shop.example.org/en/rare", "shop"),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    rules_df = create_dataframe(spark, RULE_SCHEMA, [("site", "block", "org/")])
    assert (
        evaluate_urls(create_dataframe(spark, PAGES_SCHEMA, []), rules_df).collect()
        == []
    )
    assert collect_sorted_rows(
        evaluate_urls(
            create_dataframe(spark, PAGES_SCHEMA, [(1, "http://a.org/")]),
            rules_df.limit(0),
        ),
        "verdict",
    ) == [("allow",)]


def test_sample_matches_reference_sql(spark):
    expected = connect_sample_tables("sf0.01").sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_table(
        url_verdicts(spark, get_sample_source("sf0.01")).toArrow(), expected
    )
