import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.llm import bpe, jobs, packing
from cardpulse.llm.packing import unpack_batch, optimal_boundaries, pack, plan_batches
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.plans import get_executed_plan
from tests.support import collect_sorted_rows


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * (boundaries[bisect_left(boundaries, length)] - length)
        for length, count in histogram.items()
    )


def lengths(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, n_tokens int")


def count_packed_documents(batches: list, pad_id: int) -> Counter:
    """Reconstruct documents from batches and count each (doc_id, token IDs) pair. Also validate the padding."""
    sequences = defaultdict(Counter)
    doc_counts = Counter()
    for batch in batches:
        for row, length, doc_id, digest, start in zip(
            unpack_batch(batch).tolist(), *batch[4:], strict=True
        ):
            assert set(row[length:]) <= {pad_id}
            sequences[doc_id, digest][start, tuple(row[:length])] += 1
    for (doc_id, _), chunk_counts in sequences.items():
        (
            doc_counts[
                doc_id, tuple(token for _, ids in sorted(chunk_counts) for token in ids)
            ],
        ) = set(chunk_counts.values())
    return doc_counts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=10),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*inner, max_length)
        for size in range(n_buckets)
        for inner in combinations(shorter_lengths, size)
    ]
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert tuple(boundaries) in candidates
    assert padding(histogram, boundaries) == min(
        padding(histogram, candidate) for candidate in candidates
    )


def test_plan_assigns_each_token_once_and_fills_batches_with_skewed_lengths(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 2_000)
    rng = random.Random(1)
    docs = [
        (doc_id, 17 if doc_id % 3 == 0 else int(rng.lognormvariate(3, 1)) + 1)
        for doc_id in range(3_000)
    ] + [(-1, 100_001)]
    options = {"max_length": 100, "n_buckets": 5, "token_budget": 450}
    plan = plan_batches(lengths(spark, docs), **options).collect()

    expected = [
        (doc_id, start, min(100, n_tokens - start))
        for doc_id, n_tokens in docs
        for start in range(0, n_tokens, 100)
    ]
    assert sorted(row[:3] for row in plan) == sorted(expected)
    boundaries = optimal_boundaries(Counter(length for *_, length in expected), 5)
    assert all(row.bucket == bisect_left(boundaries, row.n_tokens) for row in plan)
    slots_by_batch = defaultdict(list)
    for row in plan:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    last_batch_by_length = {
        padded_length: batch_id for batch_id, padded_length in sorted(slots_by_batch)
    }
    assert list(last_batch_by_length) == boundaries
    for (batch_id, padded_length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 450
        )
        assert (
            len(slots) == 450 // padded_length
            or batch_id == last_batch_by_length[padded_length]
        )
    assert sorted(
        plan_batches(lengths(spark, docs[::-1]).repartition(3), **options).collect()
    ) == sorted(plan)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_does_not_skew_shards(spark, monkeypatch, hot_key):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 9_000)
    skewed_df = spark.range(150_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "9 AS n_tokens"
    )
    assignments_df = packing._assign_batch_slots(
        packing._materialize_sequences(skewed_df), n_buckets=1, token_budget=90
    )
    shards, positions = (
        assignments_df.selectExpr("shard", "10 * batch_id + slot")
        .toArrow()
        .to_pydict()
        .values()
    )
    assert sorted(positions) == list(range(150_000))
    assert max(Counter(shards).values()) < 5_000


def test_handles_invalid_lengths_duplicates_and_conflicting_columns(spark):
    docs = lengths(
        spark, [(1, None), (2, 0), (3, -4), (4, 8), (4, 8), (None, 3), (5, 9)]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("key", "bucket", "total", "token_start")}
    )
    plan_df = plan_batches(docs, max_length=8, n_buckets=2, token_budget=24)
    assert collect_sorted_rows(plan_df.drop("slot")) == [
        (None, 0, 3, 0, 3, 0),
        (1, 0, 0, None, None, None),
        (2, 0, 0, None, None, None),
        (3, 0, 0, None, None, None),
        (4, 0, 8, 1, 8, 1),
        (4, 0, 8, 1, 8, 1),
        (5, 0, 8, 1, 8, 1),
        (5, 8, 1, 0, 3, 0),
    ]
    assert collect_sorted_rows(plan_df.dropna(subset="slot"), "batch_id", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (1, 2),
    ]


def test_batches_contain_padded_token_ids(spark):
    rows = [
        (1, [1, 2, 3, 4, 5]),
        (2, [6, None, 8]),
        (3, [9]),
        (3, [9]),
        (4, []),
        (5, None),
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    docs = docs.withColumns(
        dict.fromkeys(["key", "ids", "slot", "bucket", "n_tokens"], F.lit("mine"))
    )
    batches = sorted(
        pack(docs, pad_id=0, max_length=4, n_buckets=2, token_budget=8).collect()
    )
    unpacked_batches = [
        (batch.batch_id, sorted(zip(unpack_batch(batch).tolist(), batch.lengths)))
        for batch in batches
    ]
    assert unpacked_batches == [
        (0, [([5], 1), ([9], 1), ([9], 1)]),
        (1, [([1, 2, 3, 4], 4), ([6, 0, 8, 0], 3)]),
    ]


def test_pack_round_trips_documents_with_any_key_and_shuffles_token_ids_once(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 500)
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, 1, doc_id]),
            rng.choices(range(65_000), k=rng.randint(1, 50)),
        )
        for doc_id in range(600)
    ]
    rows += [*rows[:50], (-1, list(range(5_000)))]
    docs = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    options = {
        "pad_id": 65_001,
        "id_bytes": 2,
        "max_length": 20,
        "n_buckets": 3,
        "token_budget": 70,
    }
    packed_df = pack(docs, **options)
    batches = sorted(packed_df.collect())
    assert count_packed_documents(batches, 65_001) == Counter(
        (doc_id, tuple(ids)) for doc_id, ids in rows
    )
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    for batch, next_batch in zip(batches, batches[1:]):
        assert (
            len(batch.input_ids) == 70 // batch.padded_length
            or batch.bucket != next_batch.bucket
        )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*ids#",
                get_executed_plan(packed_df).split("Initial Plan")[0],
            )
        )
        == 1
    )
    assert sorted(pack(docs.repartition(3), **options).collect()) == batches


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert plan_batches(lengths(spark, [])).collect() == []
    assert (
        pack(
            create_small_dataframe(spark, [], "doc_id long, token_ids binary"), pad_id=0
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(lengths(spark, []), max_length=10, token_budget=9)


def test_job_packs_all_tokens_with_low_padding_overhead(spark, small_data):
    docs = jobs.read_table(spark, small_data, "documents")
    tokenizer = bpe.Tokenizer.read()
    encoded = bpe.encode(docs, tokenizer).select("doc_id", "token_ids").collect()
    batches = jobs.training_batches(spark, small_data).collect()
    assert count_packed_documents(batches, tokenizer.n_ids) == Counter(
        (doc_id, tuple(ids)) for doc_id, ids in encoded if ids
    )
    assert sum(unpack_batch(batch).size for batch in batches) < 1.15 * sum(
        len(ids) for _, ids in encoded
    )
