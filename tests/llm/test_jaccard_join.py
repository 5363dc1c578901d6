import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import jaccard_join, jobs, joins
from cardpulse.llm.components import connected_components
from cardpulse.llm.minhash import BAND_VALUES, SimilarityConfig
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, apply_random_edits, make_prose
from tests.support import collect_sorted_rows


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_jaccard_join(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    def make_shingles(words: list[bytes]) -> set:
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {
        doc_id: make_shingles((text or "").lower().encode().split())
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (doc_id, component_ids[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in sorted(shingles)
    ]


def make_mixed_corpus() -> list[str | None]:
    frequent_text = make_prose(1, 100)
    shared_suffix = make_prose(2, 70)
    window_words = make_prose(3, 400).split()
    long_text = make_prose(4, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[frequent_text] * 60,
        frequent_text.upper().replace(" ", " \n"),
        *(apply_random_edits(frequent_text, seed, 1 + seed % 3) for seed in range(70)),
        *(
            f"{make_prose(seed, 5 + seed % 20)} {shared_suffix}"
            for seed in range(100, 150)
        ),
        *(" ".join(window_words[start : start + 100]) for start in range(0, 300, 10)),
        long_text,
        apply_random_edits(long_text, 5, 600),
        f"{long_text[:200_000]} {make_prose(6, 30_000)}",
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize("block_rows", [8, 1_024])
def test_clusters_and_link_counts_match_brute_force(spark, block_rows):
    texts = make_mixed_corpus()
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, texts), block_rows=block_rows
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_join(dict(enumerate(texts)))


def test_links_pairs_at_threshold_but_not_below(spark):
    # 104 words yield 100 shingles and the first 84 words yield 80 of them, so Jaccard similarity is exactly 0.8.
    texts = [
        text
        for seed in range(150)
        for text in (make_prose(seed, 104), make_prose(seed, 84 - seed % 2))
    ]
    clusters_df = jaccard_join.cluster_near_duplicates(documents(spark, texts))
    assert [
        n_links for _, n_links in collect_sorted_rows(clusters_df, "doc_id", "n_links")
    ] == [1, 1, 0, 0] * 75


def test_pruning_bounds_match_beta_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def compute_tail_probability(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for band in (1, 7, 31):
        min_matches, n_compared = config.matches_needed[band], BAND_VALUES * (band + 1)
        assert (
            compute_tail_probability(min_matches - 1, n_compared)
            < 1e-3
            <= compute_tail_probability(min_matches, n_compared)
        )


@pytest.mark.parametrize(("n_words", "survivors"), [(84, 300), (44, 0)])
def test_pruning_keeps_similar_pairs_and_drops_others(n_words, survivors):
    config = SimilarityConfig()
    left_indices = np.arange(0, 600, 2)
    texts = pa.array(
        [
            text
            for seed in range(300)
            for text in (make_prose(seed, 104), make_prose(seed, n_words))
        ]
    )
    bands = config.signatures(*config.shingle_sets(texts)).T.copy()
    assert (
        len(
            config.plausible_pairs(
                bands, left_indices, left_indices + 1, np.zeros(300)
            )[0]
        )
        == survivors
    )


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", broadcast_ids)
    a, b, c, d = (make_prose(seed, 100) for seed in range(4))
    rows = [
        (5, a),
        (-3, apply_random_edits(a, 1, 1)),
        (9, a),
        (9, a),
        (7, b),
        (7, b),
        (8, None),
        (6, None),
        (None, d),
        (2**62, c),
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("id", "class_id", "listed", "fingerprint")}
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "class_id") == [
        (doc_id, "mine") for doc_id in (None, -3, 6, 7, 8, 2**62)
    ]


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_rows_with_duplicate_keys_are_deduplicated_by_text(spark, n_partitions):
    a, b, c, d = (make_prose(seed, 100 - seed) for seed in range(4))
    rows = [
        (1, a),
        (3, a),
        (3, b),
        (None, apply_random_edits(b, 1, 1)),
        (None, c),
        (None, c),
        (4, d),
        (4, apply_random_edits(d, 1, 1)),
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    deduplicated_rows = collect_sorted_rows(jaccard_join.drop_near_duplicates(docs))
    assert deduplicated_rows[:3] == [(None, c), (1, a), (3, b)] and [
        doc_id for doc_id, _ in deduplicated_rows[3:]
    ] == [4]
    assert {
        n_links
        for *_, n_links in reference_jaccard_join(
            dict(enumerate(text for _, text in deduplicated_rows))
        )
    } == {0}


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_and_empty_texts_produce_no_links(spark, texts):
    clusters_df = jaccard_join.cluster_near_duplicates(documents(spark, texts))
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, doc_id, 0, 1) for doc_id in range(len(texts))
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(30)]
        + [(999, node) for node in range(100, 300)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_job_matches_brute_force(spark, small_data):
    texts = dict(
        jobs.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(
        jobs.near_duplicate_classes(spark, small_data)
    ) == reference_jaccard_join(texts)
