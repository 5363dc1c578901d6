"""Heuristic text quality filters, applied as a cascade that short-circuits on the first failed rule.

Rule order affects the cost but not which texts pass. :func:`plan_cascade` profiles each rule on a sample and
orders the rules by rejections per CPU second, highest first.
"""

import math
import string
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardpulse.llm import ragged
from cardpulse.llm.batches import (
    map_batches,
    pieces,
    sanitize_utf8,
    where_computed,
    with_computed,
)
from cardpulse.llm.words import LETTERS, Words, byte_class

REPEAT_WINDOW = 8

_SYMBOLS = byte_class("#*$%&|<>")
_BEGINS_WORD_CHARACTER = bytes(
    chr(byte) not in string.whitespace and byte >> 6 != 0b10 for byte in range(256)
)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines, offsets = words.lines()
    distinct = np.unique(
        ragged.segment_ids(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    return np.diff(offsets) - np.bincount(distinct >> 32, minlength=len(offsets) - 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, offsets = words.windows(REPEAT_WINDOW)
    keys = ngram_hashes + ragged.segment_ids(offsets).view(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    duplicate_indices = np.flatnonzero(
        pc.is_in(pa.array(keys), duplicate_keys).to_numpy(zero_copy_only=False)
    )
    text_indices = np.searchsorted(offsets, duplicate_indices, "right") - 1
    ngram_starts = (
        duplicate_indices - offsets[text_indices] + words.offsets[text_indices]
    )
    newly_covered = np.minimum(
        np.diff(ngram_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return ragged.segment_sums(
        newly_covered, np.searchsorted(duplicate_indices, offsets)
    )


def _count_doubled_words(words: Words) -> np.ndarray:
    keys = words.hashes() + ragged.segment_ids(words.offsets).view(np.uint64)
    return ragged.segment_sums(np.diff(keys, prepend=np.uint64(0)) == 0, words.offsets)


def _count_upper_case_words(words: Words) -> np.ndarray:
    return ragged.segment_sums(
        pc.utf8_is_upper(words.strings()).to_numpy(zero_copy_only=False), words.offsets
    )


#: Per-text measures available to rules. Words are delimited by ASCII whitespace, and blank lines are ignored.
MEASURES: dict[str, Callable[[Words], np.ndarray]] = {
    "n_words": lambda words: words.counts,
    "word_chars": lambda words: words.count_bytes(_BEGINS_WORD_CHARACTER),
    "n_symbols": lambda words: words.count_bytes(_SYMBOLS),
    "n_letter_words": lambda words: ragged.segment_sums(
        words.contain(LETTERS), words.offsets
    ),
    "n_upper_words": _count_upper_case_words,
    "n_lines": lambda words: np.diff(words.lines()[1]),
    # Words identical to the preceding word.
    "n_doubled_words": _count_doubled_words,
    # Lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a repeated n-gram (n = REPEAT_WINDOW), including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that requires a measure, or its ratio to the ``per`` measure, to be within inclusive bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float = 0
    at_most: float = math.inf

    def rejects(self, batch: "_Batch") -> np.ndarray:
        value = batch[self.measure] / (
            np.maximum(batch[self.per], 1) if self.per else 1
        )
        return (value < self.at_least) | (value > self.at_most)


#: Rules that apply to any language with space-delimited words.
DEFAULT_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("stuttering", "n_doubled_words", per="n_words", at_most=0.3),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("odd_word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    Rule("few_letters", "n_letter_words", per="n_words", at_least=0.7),
    Rule("shouting", "n_upper_words", per="n_words", at_most=0.4),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate (``selectivity``) and CPU seconds per text (``cost``), measured on a sample."""

    rule: Rule
    selectivity: float
    cost: float

    @property
    def rejection_per_cost(self) -> float:
        return self.selectivity / max(self.cost, 1e-12)


class _Batch:
    """A batch of texts whose measures are computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self._words, self._known = Words(texts), {}

    def __len__(self) -> int:
        return len(self._words.counts)

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = MEASURES[measure](self._words)
        return self._known[measure]

    def keep(self, mask: np.ndarray) -> None:
        self._words = self._words.of_texts(mask)
        self._known = {measure: values[mask] for measure, values in self._known.items()}


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: str = "text",
    sample_rows: int = 2_000,
) -> list[RuleProfile]:
    """Profile each rule independently on about ``sample_rows`` texts sampled across all partitions."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen, rejected, seconds = np.zeros((3, len(rules)))
        for texts in (
            batch[0][chunk] for batch in batches for chunk in pieces(batch[0])
        ):
            seen += len(texts)
            for index, rule in enumerate(rules):
                batch = _Batch(texts)
                start_time = time.thread_time()
                rejected[index] += rule.rejects(batch).sum()
                seconds[index] += time.thread_time() - start_time
        yield pa.record_batch(
            {
                "rule": np.arange(len(rules)),
                "seen": seen,
                "rejected": rejected,
                "seconds": seconds,
            }
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).select(
        sanitize_utf8(text).alias("text")
    )
    partial_stats = map_batches(
        sample,
        profile_partition,
        "rule long, seen double, rejected double, seconds double",
    )
    totals = partial_stats.groupBy("rule").sum("seen", "rejected", "seconds").collect()
    stats = {
        index: (rejected / seen, seconds / seen)
        for index, seen, rejected, seconds in totals
        if seen
    }
    return [
        RuleProfile(rule, *stats.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: str = "text",
    sample_rows: int = 2_000,
) -> list[Rule]:
    """Sort the rules by descending rejection rate per unit cost. Ties, e.g. on empty input, keep their order."""
    profiles = profile_rules(docs, rules, text, sample_rows)
    return [
        profile.rule
        for profile in sorted(profiles, key=lambda profile: -profile.rejection_per_cost)
    ]


def with_verdict(
    docs: DataFrame,
    cascade: Sequence[Rule],
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule, or null) and the measures named in ``report``.

    Each rule runs only on texts that passed the preceding rules; reported measures are computed for all texts. Texts
    are never truncated, and null is treated as empty. Duplicate rows get the same result, and existing columns with
    the same names are overwritten.
    """
    rule_names = pa.array([*(rule.name for rule in cascade), None], pa.string())

    def evaluate_rules(texts: pa.Array) -> list:
        batch = _Batch(texts)
        reported = [batch[measure] for measure in report]
        first_failed = _apply_cascade(cascade, batch)
        return [*reported, first_failed == len(cascade), rule_names.take(first_failed)]

    fields = [
        *(f"{measure} long" for measure in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_computed(docs, sanitize_utf8(text), evaluate_rules, ", ".join(fields))


def filter_by_quality(
    docs: DataFrame, cascade: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Return the rows that :func:`with_verdict` would mark as ``kept``, with their columns unchanged."""
    return where_computed(
        docs,
        sanitize_utf8(text),
        lambda texts: _apply_cascade(cascade, _Batch(texts)) == len(cascade),
    )


def _apply_cascade(cascade: Sequence[Rule], batch: _Batch) -> np.ndarray:
    """Return the index of the first failed rule for each text, or ``len(cascade)`` if all rules passed."""
    first_failed = np.full(len(batch), len(cascade))
    remaining = np.arange(len(batch))
    for index, rule in enumerate(cascade):
        if (rejected := rule.rejects(batch)).any():
            first_failed[remaining[rejected]] = index
            remaining = remaining[~rejected]
            batch.keep(~rejected)
    return first_failed
