import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.llm import jobs, vector_codes
from cardpulse.llm.vector_codes import decode, encode, fit, nearest_entries
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.plans import get_executed_plan
from tests.support import collect_sorted_rows


def table(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def find_nearest_entry(
    subvector: list[int], entries: list[list[int]]
) -> tuple[int, int]:
    """Return the squared distance and index of the nearest codebook entry, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, entry)), index)
        for index, entry in enumerate(entries)
    )


def reference_product_quantization(
    rows, n_parts=4, n_entries=256, n_iterations=4
) -> tuple[list, list[tuple]]:
    """Return the codebooks and each row's (key, code, error), computed with arbitrary-precision integers."""
    keys, vectors = zip(*sorted(rows))
    subvector_dim = len(vectors[0]) // n_parts
    codebooks = []
    subspace_matches = []
    for start in range(0, len(vectors[0]), subvector_dim):
        subvectors = [
            [math.floor(1024 * x) for x in vector[start : start + subvector_dim]]
            for vector in vectors
        ]
        entries = subvectors[:n_entries]
        for _ in range(n_iterations):
            assignments = [
                find_nearest_entry(subvector, entries)[1] for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, cluster_id in zip(subvectors, assignments)
                    if cluster_id == index
                ]
                for index in range(len(entries))
            ]
            entries = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or entry
                for cluster, entry in zip(clusters, entries)
            ]
        codebooks.append(entries)
        subspace_matches.append(
            [find_nearest_entry(subvector, entries) for subvector in subvectors]
        )
    encoded_rows = [
        (key, bytes(i for _, i in matches), sum(error for error, _ in matches))
        for key, *matches in zip(keys, *subspace_matches)
    ]
    return codebooks, sorted(encoded_rows)


@settings(max_examples=200, deadline=None, database=None)
@given(st.data(), st.sampled_from([2, 13_000, 14_000, 10**9, 2**63 - 1]))
def test_lookup_tables_give_exact_distances_at_any_magnitude(data, max_magnitude):
    points = st.lists(
        st.lists(st.integers(-max_magnitude, max_magnitude), min_size=3, max_size=3),
        min_size=1,
        max_size=9,
    )
    subvectors = data.draw(points)
    entries = data.draw(points)
    indexes, errors = nearest_entries(np.array(subvectors), np.array(entries))
    assert list(zip(errors.tolist(), indexes.tolist())) == [
        find_nearest_entry(subvector, entries) for subvector in subvectors
    ]


def test_splitting_lookup_tables_does_not_change_nearest_entries(monkeypatch):
    subvectors = np.random.default_rng(0).integers(-(10**6), 10**6, (700, 4))
    expected = nearest_entries(subvectors, subvectors[:20])
    monkeypatch.setattr(vector_codes, "_TABLE_CELLS", 5_000)
    assert np.array_equal(nearest_entries(subvectors, subvectors[:20]), expected)


def test_matches_reference_with_duplicate_vectors_regardless_of_partitioning(spark):
    points = np.random.default_rng(1).standard_normal((900, 6)) / 100
    points[::3] = points[0]
    rows = list(zip(range(-450, 450), points.tolist()))
    entries, encoded_rows = reference_product_quantization(
        rows, n_parts=2, n_entries=12
    )
    for vectors in (table(spark, rows), table(spark, rows[::-1]).repartition(7)):
        codebooks = fit(vectors, n_parts=2, n_entries=12)
        assert codebooks.entries.tolist() == entries
        assert (
            collect_sorted_rows(encode(vectors, codebooks), "vec_id", "code", "error")
            == encoded_rows
        )
    assert "Exchange" not in get_executed_plan(encode(table(spark, rows), codebooks))


def test_handles_edge_case_and_duplicate_vectors_with_column_collisions(spark):
    valid_rows = [
        (5, [0.0, -0.0]),
        *[(6, [-1e-9, 0.5])] * 2,
        (6, [-3.0, 1.0]),
        (2, [4e15, -4e15]),
        (9, [1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 1.0],
        [1.0],
        [1.0] * 4,
    ]
    vectors = table(spark, [*valid_rows, *enumerate(invalid_vectors, -20)])
    vectors = vectors.withColumns(
        dict.fromkeys(["code", "error", "key", "vector", "length"], F.lit("mine"))
    )
    codebooks, (entries, encoded_rows) = fit(
        vectors, n_parts=2, n_entries=4
    ), reference_product_quantization(valid_rows, 2, 4)
    assert codebooks.entries.tolist() == entries
    null_code_rows = [(key, None, None) for key, _ in enumerate(invalid_vectors, -20)]
    assert (
        collect_sorted_rows(encode(vectors, codebooks), "vec_id", "code", "error")
        == null_code_rows + encoded_rows
    )
    assert collect_sorted_rows(
        encode(table(spark, [(None, [3e15, -3e15])]), codebooks), "code", "error"
    ) == [(bytes(2), None)]


def test_decoding_is_within_half_a_quantization_step_with_one_entry_per_vector(spark):
    vectors = table(
        spark,
        [
            *enumerate(np.random.default_rng(2).standard_normal((50, 8)).tolist()),
            (None, [1.0] * 8),
        ],
    )
    codebooks = fit(vectors, rounds=1)
    assert codebooks.entries[:, -1].tolist() == [[1024, 1024]] * 4
    for row in decode(encode(vectors, codebooks), codebooks).collect():
        assert row.error == 0 and row.decoded == pytest.approx(
            row.embedding, abs=0.5 / 1024
        )
    invalid_codes_df = create_small_dataframe(
        spark, [(None,), (b"",), (bytes(5),), (b"\x00\x00\x00\xff",)], "code binary"
    )
    assert (
        collect_sorted_rows(decode(invalid_codes_df, codebooks), "decoded")
        == [(None,)] * 4
    )


def test_encodes_nothing_without_valid_training_vectors(spark):
    codebooks = fit(table(spark, []))
    assert encode(table(spark, []), codebooks).collect() == []
    encoded_df = encode(table(spark, [(1, []), (2, [1.0] * 4)]), codebooks)
    assert (
        collect_sorted_rows(decode(encoded_df, codebooks), "code", "error", "decoded")
        == [(None, None, None)] * 2
    )
    with pytest.raises(ValueError, match="n_entries"):
        fit(table(spark, []), n_entries=257)


def test_job_matches_reference_and_groups_null_labels_together(
    spark, small_data, tmp_path
):
    vectors = jobs.read_table(spark, small_data, "embeddings").withColumns(
        {
            "label": F.expr("if(vec_id % 3 = 0, NULL, label)"),
            "embedding": F.expr("if(vec_id % 4 = 1, NULL, embedding)"),
        }
    )
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    entries, encoded_rows = reference_product_quantization(
        collect_sorted_rows(vectors.dropna(subset="embedding"), "vec_id", "embedding")
    )
    labels = dict(collect_sorted_rows(vectors, "vec_id", "label"))
    error_by_label = Counter()
    for key, _, error in encoded_rows:
        error_by_label[labels[key]] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in entries for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    expected = [
        (key, code.hex(), error, error_by_label[labels[key]], digest)
        for key, code, error in encoded_rows
    ]
    assert (
        collect_sorted_rows(jobs.compressed_embeddings(spark, str(tmp_path)))
        == expected
    )
