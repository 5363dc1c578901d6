import codecs
import hashlib
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.llm import bpe, jobs, ragged
from cardpulse.llm.splitting import SPLIT_PATTERN
from cardpulse.llm.transducers import END, MergeTransducer, Utf8StreamDecoder
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, documents, make_prose

FRAGMENTS = st.sampled_from(
    [*"'''stremvld  \n\t1٣½.!é漢😀\u00a0\u2003\x85\x1c", "re", "ll"]
)
TRICKY_TEXTS = st.lists(FRAGMENTS, max_size=25).map("".join)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(tokenizer: bpe.Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode_batch(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return bpe.Tokenizer(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS | st.text(max_size=40), max_size=12))
def test_encode_batch_matches_tiktoken(tokenizer, expected, texts):
    assert encode_texts(tokenizer, texts) == [expected(text) for text in texts]


def test_sampled_vocabulary_tokens_in_context_match_tiktoken(
    tokenizer, expected, ranks
):
    texts = [f"e{token.decode(errors='ignore')}s" for token in list(ranks)[::7]]
    assert encode_texts(tokenizer, texts) == [expected(text) for text in texts]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12),
    st.lists(st.text("ab ", max_size=30), max_size=30),
)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, texts):
    vocabulary = [
        *(bytes([byte]) for byte in range(256)),
        *(token.encode() for token in tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert encode_texts(bpe.Tokenizer(ranks), texts) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize(
    "word",
    ["a" * 3_000, "ha" * 1_500, make_prose(1, 500).replace(" ", "")],
    ids=["a", "ha", "mixed"],
)
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, expected, word):
    transducer = MergeTransducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    state = 0
    ids = []
    pending_bytes = 0
    max_token_length = max(token_lengths.values())
    for byte in word.encode():
        state, emitted_ids = transducer.feed(state, byte)
        ids += emitted_ids
        pending_bytes += 1 - sum(token_lengths[token] for token in emitted_ids)
        assert pending_bytes <= 2 * max_token_length
    assert ids + transducer.feed(state, END)[1] == expected(word)


def test_transition_cache_reset_does_not_change_output(ranks):
    pieces = ragged.flat_bytes(pa.array(make_prose(2, 300).split()))
    transducer = MergeTransducer(ranks, max_transitions=10)
    assert np.array_equal(transducer.encode(*pieces)[0], transducer.encode(*pieces)[0])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\xa0\xbf\xc1\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"
            ),
            max_size=4,
        )
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == codecs.decode(b"".join(map(bytes, chunks)), "utf-8", "replace")


def test_decode_stream_buffers_only_incomplete_characters(tokenizer, ranks):
    ids = [ranks[bytes([byte])] for byte in "a😀b".encode()]
    assert list(tokenizer.decode_stream([token] for token in ids)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "b",
        "",
    ]
    assert list(tokenizer.decode_stream([ids[:3]])) == ["a", "\ufffd"]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_long_and_duplicate_texts(
    spark, tokenizer, expected, packed
):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|>",
        "漢字😀" * 5_000,
        make_prose(3, 100_000),
    ]
    docs = documents(spark, texts).withColumns(
        {"token_ids": F.lit("stale"), "fields": F.lit(7)}
    )
    result = (
        bpe.decode(bpe.encode(docs, tokenizer, packed=packed), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    ids = [
        np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        for row in result
    ]
    assert ids == [expected(text or "") for text in texts]
    assert [row.decoded for row in result] == [text or "" for text in texts]
    assert {row.fields for row in result} == {7}


def test_decode_handles_unknown_and_null_token_ids(spark, tokenizer, ranks):
    rows = [(0, None), (1, []), (2, [ranks[b"a"], None, -1, 10**9])]
    docs = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_column(bpe.decode(docs, tokenizer), "decoded") == [
        "",
        "",
        "a\ufffd\ufffd\ufffd",
    ]


def test_handles_empty_input_and_empty_texts(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )
    assert collect_column(
        bpe.count_tokens(documents(spark, [None, ""]), tokenizer), "n_tokens"
    ) == [0, 0]


def test_round_trip_job_returns_expected_counts_and_digests(
    spark, small_data, expected
):
    docs = jobs.read_table(spark, small_data, "documents")
    for row in (
        jobs.token_round_trip(spark, small_data).join(docs, "doc_id", "right").collect()
    ):
        ids = expected(row.text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
