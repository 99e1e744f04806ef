"""Tests for both suffix array construction algorithms, verified against a naive suffix sort."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from campusmeter.llm.suffix_arrays import sort_by_doubling, sort_by_lyndon_groups

SYMBOLS = st.lists(
    st.lists(st.integers(0, 3), max_size=5).flatmap(
        lambda fragment: st.sampled_from([fragment, fragment * 7])
    )
)


@settings(max_examples=300, deadline=None, database=None)
@given(SYMBOLS)
def test_lyndon_grouping_sorts_all_suffixes(fragments):
    text = sum(fragments, [])
    assert sort_by_lyndon_groups(np.array(text, int)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(SYMBOLS)
def test_prefix_doubling_builds_suffix_and_lcp_arrays(fragments):
    text = [*sum(fragments, []), -1]
    suffix_array, lcp = sort_by_doubling(np.array(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
