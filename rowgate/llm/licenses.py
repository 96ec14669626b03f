"""Detect license names and notices in text using a word-level suffix automaton.

A *word* is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so line
breaks, comment markers and punctuation do not affect matching. Texts are scanned with a single
automaton built from all templates. A name must match in full. For a notice, long matches that occur
in the same order in the text and the template are chained, and the chain must meet a minimum
template coverage.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowgate.llm.documents import make_vectorized_udf, sanitize_text
from rowgate.llm.license_texts import NAMES, NOTICES
from rowgate.llm.suffix_automaton import SuffixAutomaton
from rowgate.llm.texts import Words

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SCAN_SCHEMA = """
    n_words long,
    spans array<struct<first_word long, end_word long, label string, name string, coverage double>>
"""
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "label": pa.string(),
        "name": pa.string(),
        "coverage": pa.float64(),
    }
)


class Span(NamedTuple):
    """A matched word range ``[first_word, end_word)`` and the fraction of the template it covers.

    ``name`` is the matched license name, or an empty string for a notice.
    """

    first_word: int
    end_word: int
    label: str
    name: str
    coverage: float


class _Template(NamedTuple):
    label: str
    name: str
    length: int


class _Chain(NamedTuple):
    covered: int
    first_word: int
    end_word: int
    template_end: int


class LicenseScanner:
    """Scanner for license ``names`` (phrase to label) and ``notices`` (label to notice text).

    Notice matches must be at least ``min_match`` words long. A chain may skip up to ``max_gap``
    words of the text between matches, and must cover at least ``min_coverage`` of the notice.
    Overlapping notices are resolved by best fit, then by label order.
    """

    def __init__(
        self,
        names: Mapping[str, str] = NAMES,
        notices: Mapping[str, str] = NOTICES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ) -> None:
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = Words.of(
            pa.array([*names, *notices.values()], pa.string()), _SEPARATORS
        )
        if min_match < 2 or (np.diff(words.bounds) < 2).any():
            raise ValueError("templates and matches need at least two words")
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:end] for start, end in pairwise(words.bounds)]
        template_keys = [(label, name) for name, label in names.items()] + [
            (label, "") for label in notices
        ]
        self._templates = [
            _Template(*key, len(seq)) for key, seq in zip(template_keys, sequences)
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._pairs = pa.array(
            sorted(
                {
                    left << 32 | right
                    for seq in sequences
                    for left, right in pairwise(seq)
                }
            ),
            pa.int64(),
        )
        self._places = [
            [
                match
                for match in self._automaton.places(state)
                if self._is_long(match[0], match[2])
            ]
            for state in range(len(self._automaton.moves))
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_words`` and ``spans`` per text, with spans sorted by position."""
        words = Words.of(texts, _SEPARATORS)
        tokens = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        matches: dict[int, dict] = defaultdict(dict)
        for start, end in self._stretches(tokens, words.bounds):
            row = int(np.searchsorted(words.bounds, start, "right")) - 1
            matches[row].update(
                self._matches(tokens[start:end], start - int(words.bounds[row]))
            )
        spans = [sorted(self._spans(matches.get(row, {}))) for row in range(len(texts))]
        columns = [
            pa.array(np.diff(words.bounds)),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans"])

    def _is_long(self, template_id: int, length: int) -> bool:
        template = self._templates[template_id]
        return length >= (template.length if template.name else self._min_match)

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the token ranges in which every bigram also occurs in a template.

        Matches outside these ranges are at most one word long, so the automaton can skip most text.
        """
        in_vocab = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigrams = tokens[in_vocab].astype(np.int64) << 32 | tokens[in_vocab + 1]
        extends_run = np.zeros(len(tokens) + 1, bool)
        extends_run[in_vocab + 1] = pc.is_in(bigrams, self._pairs).to_numpy(
            zero_copy_only=False
        )
        extends_run[bounds] = False
        edges = np.flatnonzero(extends_run[1:] != extends_run[:-1])
        return zip(edges[0::2].tolist(), (edges[1::2] + 1).tolist())

    def _matches(
        self, tokens: np.ndarray, first_word: int
    ) -> Iterator[tuple[tuple, int]]:
        """Yield ``((template_id, text_start, template_start), length)`` as each match extends."""
        statistics = self._automaton.matching_statistics(tokens.tolist())
        for end_word, (state, matched_length) in enumerate(statistics, first_word + 1):
            for template_id, template_end, max_length in self._places[state]:
                length = min(matched_length, max_length)
                if self._is_long(template_id, length):
                    yield (
                        template_id,
                        end_word - length,
                        template_end - length,
                    ), length

    def _spans(self, matches: dict[tuple, int]) -> Iterator[Span]:
        chains: dict[int, list[_Chain]] = defaultdict(list)
        candidates = []
        for (template_id, start, template_start), length in sorted(matches.items()):
            label, name, template_len = self._templates[template_id]
            if name:
                yield Span(start, start + length, label, name, 1.0)
                continue
            active = [
                chain
                for chain in chains[template_id]
                if start - chain.end_word <= self._max_gap
            ]
            best = _Chain(length, start, start + length, template_start + length)
            for chain in active:
                overlap = max(
                    chain.end_word - start, chain.template_end - template_start, 0
                )
                if overlap < length and chain.covered + length - overlap > best.covered:
                    covered = chain.covered + length - overlap
                    best = best._replace(covered=covered, first_word=chain.first_word)
            chains[template_id] = [*active, best]
            if best.covered >= self._min_coverage * template_len:
                span = Span(
                    best.first_word,
                    best.end_word,
                    label,
                    name,
                    best.covered / template_len,
                )
                candidates.append((template_len - 2 * best.covered, span))

        used_positions: set[int] = set()
        for _, span in sorted(candidates):
            if used_positions.isdisjoint(range(span.first_word, span.end_word)):
                used_positions.update(range(span.first_word, span.end_word))
                yield span


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, output_col: str = "licenses"
) -> DataFrame:
    """Add ``output_col``, a struct of ``n_words`` and every matched :class:`Span`.

    A null or empty ``text`` has no words and no spans. Does not trigger a shuffle.
    """
    scanner = scanner or LicenseScanner()
    return docs.withColumn(
        output_col,
        make_vectorized_udf(lambda: scanner.scan, _SCAN_SCHEMA)(sanitize_text()),
    )
