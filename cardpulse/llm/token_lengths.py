"""Count tokens using a public tokenizer's native library. Python workers return only the counts.

The libraries use on the order of a hundred bytes of memory per input byte in each call. Long texts are therefore split
into chunks, only at guaranteed token boundaries, and the chunks are encoded in batches of equal byte size.
If the tokenizer drops spaces, every space is a safe boundary, and repeated chunks need not be re-encoded.
"""

import json
import math
import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import compress, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from cardpulse.llm import ragged
from cardpulse.llm.batches import sanitize_utf8, with_computed
from cardpulse.llm.vocabulary import resolve_tokenizer_path

WORD_BPE = "word_bpe_49k.json"

#: Limits of the per-worker count cache (about 100 MB). It keeps the first short chunks seen; frequent ones appear early.
_REMEMBERED_PIECES = 1_000_000
_REMEMBERED_CHARS = 24

#: Bytes of text per Arrow batch, within which chunks are deduplicated.
_ARROW_BYTES = 4 << 20

#: Matches before whitespace that ends a word, and before punctuation that ends a Chinese or Japanese word.
_WORD_END_PATTERN = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[ぁ-ん一-龥])(?=[、。，])")
#: Matches a single space between two words.
_SINGLE_SPACE_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

#: Normalizer and pre-tokenizer steps from the word-level BPE ``tokenizers`` config. The latter drops all whitespace.
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

#: Steps that never depend on context across a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    _COLLAPSE_SPACE,
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    _WORD_SPLIT_PRE_TOKENIZER,
)


class TokenCounter(ABC):
    """Base class for token counters. Holds a serialised tokenizer, which each worker process loads lazily."""

    #: Whether text can be split at any space, discarding the space, without changing the token count.
    drops_spaces = False

    def __init__(self, content: bytes):
        self.content = content
        self._remembered: dict[str, int] = {}

    def __reduce__(self):
        return type(self), (self.content,)

    @staticmethod
    def read(path: str | None = None) -> "TokenCounter":
        """Load a tokenizers ``.json`` or sentencepiece ``.model`` file. The file only needs to exist on the driver."""
        file = Path(resolve_tokenizer_path(path, WORD_BPE))
        counter_types = {".json": TokenizersCounter, ".model": SentencePieceCounter}
        if file.suffix not in counter_types:
            raise ValueError(f"{file} must end in one of {list(counter_types)}")
        return counter_types[file.suffix](file.read_bytes())

    @property
    @abstractmethod
    def boundary(self) -> re.Pattern | None:
        """Pattern to split on, discarding the match, without changing the token count. None if no safe split is known."""

    @abstractmethod
    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text using a single library call."""

    def pieces(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Split a text at the first safe boundary after every ``chunk_chars``. Spans with no boundary are not split."""
        start = 0
        while self.boundary and (
            match := self.boundary.search(text, start + chunk_chars)
        ):
            yield text[start : match.start()]
            start = match.end()
        yield text[start:]

    def count(self, texts: list[str], chunk_chars: int, batch_bytes: int) -> np.ndarray:
        """Return the token count of each text, encoding long texts in chunks."""
        chunked_texts = [list(self.pieces(text, chunk_chars)) for text in texts]
        chunks = [chunk for text_chunks in chunked_texts for chunk in text_chunks]
        lengths = np.zeros(len(chunks), np.int64)
        for batch in balanced_batches(
            np.array([len(chunk.encode()) for chunk in chunks], np.int64), batch_bytes
        ):
            lengths[batch] = self.lengths(chunks[batch])
        return ragged.segment_sums(
            lengths,
            ragged.lengths_to_offsets(
                [len(text_chunks) for text_chunks in chunked_texts]
            ),
        )

    def count_array(
        self, texts: pa.Array, chunk_chars: int, batch_bytes: int
    ) -> np.ndarray:
        """Count tokens like :meth:`count`, for an Arrow array without nulls."""
        if not self.drops_spaces:
            return self.count(texts.to_pylist(), chunk_chars, batch_bytes)
        splits = pc.split_pattern(texts, " ")
        chunks = splits.flatten().dictionary_encode()
        lengths = self._recall_or_count(
            chunks.dictionary.to_pylist(), chunk_chars, batch_bytes
        )
        return ragged.segment_sums(
            lengths[chunks.indices.to_numpy()],
            ragged.lengths_to_offsets(splits.value_lengths().to_numpy()),
        )

    def _recall_or_count(
        self, chunks: list[str], chunk_chars: int, batch_bytes: int
    ) -> np.ndarray:
        lengths = np.array(
            [self._remembered.get(chunk, -1) for chunk in chunks], np.int64
        )
        is_miss = lengths < 0
        misses = list(compress(chunks, is_miss))
        lengths[is_miss] = self.count(misses, chunk_chars, batch_bytes)
        cacheable = (
            (chunk, n)
            for chunk, n in zip(misses, lengths[is_miss].tolist())
            if len(chunk) <= _REMEMBERED_CHARS
        )
        self._remembered.update(
            islice(cacheable, _REMEMBERED_PIECES - len(self._remembered))
        )
        return lengths


class TokenizersCounter(TokenCounter):
    """Token counter backed by the tokenizers library. Any configured truncation and padding are disabled."""

    @cached_property
    def boundary(self) -> re.Pattern | None:
        config = json.loads(self.content)
        first, *rest = _get_stage_steps(config["pre_tokenizer"], "pretokenizers") or [
            {}
        ]
        is_safe = (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _get_stage_steps(config["normalizer"], "normalizers")
            )
            and any(
                pre_tokenizer.items() <= first.items()
                for pre_tokenizer in _WORD_PRE_TOKENIZERS
            )
            and all(
                step["type"] in ("ByteLevel", "Digits", "Punctuation", "Split")
                for step in rest
            )
            and not any(
                token["rstrip"] or _may_span_words(token["content"])
                for token in config["added_tokens"]
            )
        )
        if not is_safe:
            return None
        return (
            _build_boundary_pattern(config["added_tokens"])
            if first == _WORD_SPLIT_PRE_TOKENIZER
            else _WORD_END_PATTERN
        )

    @cached_property
    def drops_spaces(self) -> bool:
        steps = _get_stage_steps(
            json.loads(self.content)["pre_tokenizer"], "pretokenizers"
        )
        return self.boundary is not None and steps[0] == _WORD_SPLIT_PRE_TOKENIZER

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = {**json.loads(self.content), "truncation": None, "padding": None}
        if self.drops_spaces:
            # Skip collapsing whitespace that is dropped anyway; it would take an eighth of the runtime.
            normalizers = [
                step
                for step in _get_stage_steps(config["normalizer"], "normalizers")
                if step != _COLLAPSE_SPACE
            ]
            config["normalizer"] = {"type": "Sequence", "normalizers": normalizers}
        return tokenizers.Tokenizer.from_str(json.dumps(config))


class SentencePieceCounter(TokenCounter):
    """Token counter backed by the sentencepiece library."""

    @cached_property
    def boundary(self) -> re.Pattern | None:
        """Split on single spaces if the model adds a prefix space and no vocabulary piece has a non-leading space."""
        vocab = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        adds_space = self._processor.normalize("a b") == "▁a▁b"
        return (
            _SINGLE_SPACE_PATTERN
            if adds_space and not any("▁" in piece.lstrip("▁") for piece in vocab)
            else None
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._processor.encode(
                    texts, add_bos=False, add_eos=False, num_threads=1
                ),
            )
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


def with_token_counts(
    docs: DataFrame,
    counter: TokenCounter,
    text: str = "text",
    chunk_chars: int = 512,
    batch_bytes: int = 4_096,
) -> DataFrame:
    """Add ``n_tokens``, the library's token count for the full text without adding special tokens. Does not shuffle.

    Special tokens within a text get the library's default handling. Null or empty texts have 0 tokens, and invalid
    UTF-8 bytes count as U+FFFD. Neither ``chunk_chars`` nor ``batch_bytes`` affects the counts. All rows are preserved,
    including duplicates, and an existing ``n_tokens`` column is overwritten.
    """
    if min(chunk_chars, batch_bytes) < 1:
        raise ValueError("piece_chars and batch_bytes must be positive")
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [broadcast_counter.value.count_array(texts, chunk_chars, batch_bytes)]

    return with_computed(
        docs, sanitize_utf8(text), count_tokens, "n_tokens long", _ARROW_BYTES
    )


def balanced_batches(sizes: np.ndarray, batch_bytes: int) -> list[slice]:
    """Group consecutive chunks into slices of equal byte size, at most ``batch_bytes``, to within one chunk."""
    offsets = ragged.lengths_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], max(1, math.ceil(offsets[-1] / batch_bytes)), endpoint=False
    )
    bounds = np.unique([*np.searchsorted(offsets, target_offsets), len(sizes)]).tolist()
    return list(map(slice, bounds, bounds[1:]))


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _build_boundary_pattern(added_tokens: list[dict]) -> re.Pattern:
    """Build a ``_WORD_SPLIT_PRE_TOKENIZER`` boundary regex that also splits unspaced text (base64, minified code).

    The pre-tokenizer ends a run of letters at punctuation, and any run at a digit or whitespace. ASCII characters never
    combine with the preceding character, so splitting before one is safe unless it could be part of an added token.
    """
    if any(token["single_word"] for token in added_tokens):
        return _WORD_END_PATTERN
    reserved = "".join(token["content"] for token in added_tokens)
    not_reserved = f"(?![{re.escape(reserved)}])" if reserved else ""
    after_letter = f"(?<=[A-Za-z])(?=[{re.escape(string.punctuation)}])"
    return re.compile(
        rf"{_WORD_END_PATTERN.pattern}|(?:(?=[0-9 \t\r\n])|{after_letter}){not_reserved}"
    )


def _may_span_words(token: str) -> bool:
    return not re.fullmatch(r"[!-~]+", token)
