"""Detect licences by streaming text through a suffix automaton of templates and chaining long matches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.arrays import row_indices_at, mask_to_spans
from campusmeter.llm.frames import AliasedTable, Columns, with_computed_columns
from campusmeter.llm.licence_templates import TEMPLATES
from campusmeter.llm.suffix_automaton import SuffixAutomaton
from campusmeter.llm.texts import ALPHANUMERIC, Texts, Words, factorize

_SCAN_SCHEMA = "n_words long, findings array<struct<start: long, end: long, template: int, label: string, coverage: double>>"


@dataclass(frozen=True)
class ChainingConfig:
    """Chaining thresholds. A template is detected when in-order matches cover at least ``percent`` of its words.

    Each match needs at least ``min_words``, with at most ``max_gap`` words between consecutive matches
    in both the text and the template. Templates of up to ``exact_words`` must match in full, because
    a single word can change their meaning.
    """

    min_words: int = 3
    max_gap: int = 20
    percent: int = 75
    exact_words: int = 10


class _Chain(NamedTuple):
    """Matches against one template, spanning text words ``start`` to ``end`` and ending at template offset ``reached``."""

    start: int
    end: int
    reached: int
    covered: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    chaining: ChainingConfig = ChainingConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Scan each row for licences and add ``n_words``, ``findings``, ``labels`` and ``score``, without a shuffle.

    ``templates`` are (label, text) pairs. Words are runs of letters and digits with A-Z lowercased, so
    comment markers and line breaks do not affect matching. Each finding has the half-open word span
    ``start`` to ``end``, the ``template`` index, its ``label``, and the ``coverage`` of its words.
    All occurrences are listed in order. ``labels`` are distinct and sorted, and ``score`` is the
    maximum coverage, or 0 if there are no findings.

    Null and empty texts have no words or findings. Long texts are not truncated. All templates matching
    the same words are reported. Where chains for one template overlap, higher coverage takes precedence,
    then the earlier start. Rows are scanned independently, so duplicate rows get identical findings and
    empty input returns no rows. Other columns are preserved unless an added column has the same name.
    """
    aliased = AliasedTable(docs)
    scanner = _Scanner(templates, chaining)
    text_col = aliased[text]
    scanned = with_computed_columns(
        aliased.rows,
        text_col,
        lambda chunk: scanner.scan(chunk[text_col]),
        _SCAN_SCHEMA,
    )
    summary = {
        "labels": F.sort_array(F.array_distinct("findings.label")),
        "score": F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)),
    }
    return aliased.restore(
        scanned.withColumns(summary), "n_words", "findings", *summary
    )


def _split_words(column: pa.Array) -> Words:
    return Words.of(Texts.of(column).lower(), ALPHANUMERIC)


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]], chaining: ChainingConfig):
        words = _split_words(pa.array([text for _, text in templates], pa.string()))
        if not len(templates) or not words.counts.all():
            raise ValueError("there must be a template, and each must have a word")
        word_ids, self._vocabulary = factorize(words.spellings)
        self._automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(word_ids, words.offsets[1:-1])]
        )
        self._labels = [label for label, _ in templates]
        self._sizes = words.counts.tolist()
        self._least = [
            size if size <= chaining.exact_words else chaining.min_words
            for size in self._sizes
        ]
        self._chaining = chaining

    def scan(self, column: pa.Array) -> Columns:
        words = _split_words(column)
        matches_by_row: list[dict] = [defaultdict(dict) for _ in words.counts]
        for row, offset, run in self._runs(words):
            self._match(run, offset, matches_by_row[row])
        findings = [
            sorted(
                finding
                for template, matches in row.items()
                for finding in self._chain(template, matches)
            )
            for row in matches_by_row
        ]
        return {"n_words": words.counts, "findings": findings}

    def _runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, start offset, word ids) for each run of template vocabulary words that is long enough to match.

        Out-of-vocabulary words reset the automaton, so only these runs need to be scanned.
        """
        local_ids, vocabulary = factorize(words.spellings)
        word_ids = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[local_ids]
        )
        starts, ends = mask_to_spans(word_ids >= 0, words.offsets)
        long_enough = ends - starts >= min(self._least)
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = row_indices_at(words.offsets, starts)
        for row, offset, start, end in np.column_stack(
            [rows, starts - words.offsets[rows], starts, ends]
        ).tolist():
            yield row, offset, word_ids[start:end].tolist()

    def _match(
        self,
        run: list[int],
        offset: int,
        matches: dict[int, dict[tuple[int, int], int]],
    ) -> None:
        """Store each maximal match's length in ``matches``, keyed by template and then (text start, template start)."""
        min_length = min(self._least)
        for end, (state, length) in enumerate(
            self._automaton.matching_statistics(run), offset + 1
        ):
            if length < min_length:
                continue
            max_lengths: dict[tuple[int, int], int] = {}
            for suffix_state, suffix_length in self._automaton.suffixes(
                state, length, min_length
            ):
                for end_position in self._automaton.ends[suffix_state]:
                    max_lengths.setdefault(end_position, suffix_length)
            for (template, template_end), match_length in max_lengths.items():
                if match_length >= self._least[template]:
                    matches[template][
                        end - match_length, template_end - match_length
                    ] = match_length

    def _chain(
        self, template: int, matches: dict[tuple[int, int], int]
    ) -> Iterator[tuple[int, int, int, str, float]]:
        template_size = self._sizes[template]
        max_gap = self._chaining.max_gap
        chains: list[_Chain] = []
        active_chains: list[_Chain] = []
        for (start, template_start), length in sorted(matches.items()):
            end = start + length
            template_end = template_start + length
            active_chains = [
                chain for chain in active_chains if chain.end + max_gap >= start
            ]
            candidates = [_Chain(start, end, template_end, length)]
            for chain in active_chains:
                added_words = min(length, end - chain.end, template_end - chain.reached)
                if added_words > 0 and template_start - chain.reached <= max_gap:
                    candidates.append(
                        _Chain(
                            chain.start, end, template_end, chain.covered + added_words
                        )
                    )
            chains.append(max(candidates, key=lambda chain: chain.covered))
            active_chains.append(chains[-1])

        reported_positions: set[int] = set()
        for chain in sorted(chains, key=lambda chain: (-chain.covered, chain.start)):
            span = range(chain.start, chain.end)
            meets_threshold = (
                100 * chain.covered >= self._chaining.percent * template_size
            )
            if (
                chain.covered == template_size
                or meets_threshold
                and reported_positions.isdisjoint(span)
            ):
                reported_positions.update(span)
                yield chain.start, chain.end, template, self._labels[
                    template
                ], chain.covered / template_size
