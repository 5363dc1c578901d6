"""Byte-level BPE encoding and decoding of text columns. Neither needs a shuffle."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from cardpulse.llm import ragged
from cardpulse.llm.batches import sanitize_utf8, with_computed
from cardpulse.llm.splitting import split_points
from cardpulse.llm.transducers import ID_BYTES, MergeTransducer, Utf8StreamDecoder
from cardpulse.llm.vocabulary import read_ranks

_CHUNK_BYTES = 1 << 20
_DECODE_BATCH_SIZE = 4096


class Tokenizer:
    """Byte-level BPE tokenizer. Each worker process lazily builds its own merge transducer from the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def read(cls, path: str | None = None) -> "Tokenizer":
        return cls(read_ranks(path))

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    @property
    def n_ids(self) -> int:
        """The maximum token id plus one. This value is unassigned, so it can be used as the padding id."""
        return max(self.ranks.values()) + 1

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it.

        Each distinct pre-token is encoded once. A pre-token found in the vocabulary maps directly to its id,
        regardless of the merge rules.
        """
        data, text_offsets = ragged.flat_bytes(texts)
        split_offsets = split_points(data, text_offsets)
        pretokens = ragged.to_binary_array(data, split_offsets).dictionary_encode()
        merged_ids = ragged.to_binary_array(
            *self._transducer.encode(*ragged.flat_bytes(pretokens.dictionary))
        )
        exact_ids = (
            pc.index_in(pretokens.dictionary, self._tokens)
            .view(pa.binary(ID_BYTES))
            .cast(pa.large_binary())
        )
        packed, offsets = ragged.flat_bytes(
            pc.coalesce(exact_ids, merged_ids).take(pretokens.indices)
        )
        return (
            packed.view("<u4"),
            offsets[np.searchsorted(split_offsets, text_offsets)] // ID_BYTES,
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode token ids incrementally, yielding the text for each chunk and then flushing the decoder."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            data, _ = ragged.flat_bytes(
                self._spellings.take(np.minimum(ids.view(np.uint64), unknown_id))
            )
            yield decoder.feed(data.tobytes())
        yield decoder.finish()

    def decode_batch(self, sequences: Iterable[np.ndarray]) -> pa.Array:
        """Decode each sequence of token ids to a string, processing it in size-bounded chunks."""

        def iter_chunks(ids: np.ndarray) -> Iterator[np.ndarray]:
            return (
                ids[start : start + _DECODE_BATCH_SIZE]
                for start in range(0, len(ids), _DECODE_BATCH_SIZE)
            )

        return pa.array(
            ["".join(self.decode_stream(iter_chunks(ids))) for ids in sequences],
            pa.string(),
        )

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. Unassigned ids and a trailing sentinel entry are null."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return self._tokens.fill_null("\ufffd".encode())


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    packed: bool = False,
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column that matches tiktoken's encoding of the full text without special tokens.

    The column is an array by default. With ``packed``, it uses the binary token file format: little-endian unsigned
    integers of ``id_bytes`` bytes each. Null or empty text produces no ids. All rows are preserved, including
    duplicates, and an existing ``token_ids`` column is replaced.
    """
    if tokenizer.n_ids > 256**id_bytes:
        raise ValueError(f"{tokenizer.n_ids} ids do not fit in {id_bytes} bytes")
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer_bc.value.encode_batch(texts)
        return [
            (
                ragged.to_binary_array(ids.astype(f"<u{id_bytes}"), offsets)
                if packed
                else ragged.to_list_array(ids, offsets)
            )
        ]

    output_schema = "token_ids binary" if packed else "token_ids array<int>"
    return with_computed(
        df, sanitize_utf8(text_col), encode_chunk, output_schema, _CHUNK_BYTES
    )


def count_tokens(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of ids that :func:`encode` produces, without sending the ids back to the JVM."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_chunk_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [np.diff(tokenizer_bc.value.encode_batch(texts)[1])]

    return with_computed(
        df, sanitize_utf8(text_col), count_chunk_tokens, "n_tokens long", _CHUNK_BYTES
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` column, replacing any existing column of that name.

    Null or empty input decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    is_packed = df.select(token_ids_col).schema[0].dataType == BinaryType()

    def extract_ids(value: pa.Scalar) -> np.ndarray:
        if not value.is_valid:
            return np.empty(0, int)
        return (
            np.frombuffer(value.as_buffer(), "<u4")
            if is_packed
            else value.values.fill_null(-1).to_numpy()
        )

    def decode_chunk(values: pa.Array) -> list[pa.Array]:
        return [tokenizer_bc.value.decode_batch(map(extract_ids, values))]

    return with_computed(df, token_ids_col, decode_chunk, "decoded string")


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Combine packed :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer_bc.value.encode_batch(texts)
        return [
            ragged.to_binary_array(ids, offsets),
            tokenizer_bc.value.decode_batch(np.split(ids, offsets[1:-1])),
        ]

    return with_computed(
        df,
        sanitize_utf8(text_col),
        round_trip,
        "token_ids binary, decoded string",
        _CHUNK_BYTES,
    )
