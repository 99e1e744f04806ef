"""Tests for classification by rule table joins, compared with brute-force rule matching."""

from __future__ import annotations

from operator import contains
from random import Random

import pytest

from campusmeter.operators.rule_joins import (
    find_fragment_candidates,
    label_by_band,
    label_by_fragment,
    label_by_prefix,
)
from tests.support import create_dataframe, collect_sorted_rows

RULES_SCHEMA = "lookup_id long, code string, label string"


@pytest.fixture
def classify(spark):
    def get_labels(operator, rules: list[tuple[str, str]], texts) -> dict:
        rules_df = create_dataframe(
            spark,
            RULES_SCHEMA,
            [(index, *rule) for index, rule in reversed(list(enumerate(rules)))],
        )
        labelled = collect_sorted_rows(
            operator(
                create_dataframe(spark, "code string", zip(texts)),
                "code",
                rules_df,
                "label",
            )
        )
        assert len(labelled) == len(texts)
        return dict(labelled)

    return get_labels


def test_rule_order_takes_precedence_over_match_position_and_length(classify):
    by_fragment = classify(
        label_by_fragment,
        [("clinic", "MDHS"), ("polymer", "MSE")],
        ["polymer clinic", "law"],
    )
    by_prefix = classify(
        label_by_prefix, [("06", "MSE"), ("0604", "MDHS")], ["060401", "106"]
    )
    assert by_fragment | by_prefix == {
        "polymer clinic": "MDHS",
        "law": None,
        "060401": "MSE",
        "106": None,
    }


def test_bands_match_on_first_three_digits(classify):
    cases = {
        "4599": "MSE",
        "460H": "MGSE",
        "999": "MGSE",
        "399": None,
        "46": None,
        "TBA": None,
    }
    assert classify(label_by_band, [("460", "MGSE"), ("400", "MSE")], cases) == cases
    cases = {"0071": "first", "006": None, "7": None, None: None}
    assert (
        classify(
            label_by_band, [("7", "first"), ("007", "second"), ("x", "none")], cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("operator", "applies"),
    [(label_by_fragment, contains), (label_by_prefix, str.startswith)],
)
@pytest.mark.parametrize("catch_all", [[], [("", "any")]])
def test_rule_joins_match_brute_force(classify, operator, applies, catch_all):
    rng = Random(1)

    def generate_text(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("ab.\n\U0001f600", k=rng.randint(min_length, max_length))
        )

    codes = sorted((generate_text(2, 7) for _ in range(300)), key=len, reverse=True)
    rules = [
        *((code, str(index)) for index, code in enumerate([*codes, "."])),
        *catch_all,
    ]
    texts = [
        *(generate_text(0, 14) for _ in range(1000)),
        None,
        "z" * 100_000 + codes[0],
    ]
    expected = {
        text: next((label for code, label in rules if applies(text, code)), None)
        for text in texts
        if text
    }
    assert classify(operator, rules, texts) == expected | {
        None: None,
        "": "any" if catch_all else None,
    }


@pytest.mark.parametrize(
    "operator", [label_by_fragment, label_by_prefix, label_by_band]
)
def test_empty_rule_table_yields_null_labels(classify, operator):
    assert classify(operator, [], ["123"]) == {"123": None}


def test_candidate_count_is_bounded_when_rules_share_common_words(spark):
    names_df = spark.range(20_000).selectExpr(
        "id", "'school of ' || md5(string(id)) AS text"
    )
    rules_df = names_df.selectExpr("id AS lookup_id", "text AS code", "'MSE' AS label")
    assert (
        1_000
        <= find_fragment_candidates(
            names_df.limit(1_000).withColumnRenamed("id", "text_hash"), rules_df
        ).count()
        < 10_000
    )
