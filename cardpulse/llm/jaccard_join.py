"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature per document, and deduplicate documents with identical shingle sets.
2. Assign documents that match on a band to the same LSH *bucket*. Compare their signatures incrementally and prune
   a pair as soon as it is unlikely to reach the threshold (BayesLSH, Satuluri and Parthasarathy 2012).
3. Re-read only the remaining candidates and compare their shingle sets exactly.
4. Form clusters from the connected components of the similarity graph.

Pairs are never materialized as rows. Buckets are partitioned into blocks and related documents into *cells*, both of
bounded size, and a task processes two at a time. Pruning emits the documents to verify; verification emits a match
count and one edge per document. A group of n near-duplicates therefore shuffles n * n / ``block_rows`` rows,
distributed across as many tasks as needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import ragged
from cardpulse.llm.batches import map_batches, map_groups, sanitize_utf8, with_computed
from cardpulse.llm.components import connected_components
from cardpulse.llm.expressions import unique_column_name
from cardpulse.llm.joins import broadcast_if_small, join_salted, salt_bitmask
from cardpulse.llm.minhash import SimilarityConfig, fingerprints
from cardpulse.sources.scratch import materialize, materialize_result

#: A cell is limited to roughly ``block_rows`` times this many shingles, so long documents mean fewer rows per cell.
_SHINGLES_PER_ROW = 1_000
_PAIR_BATCH_SIZE = 1 << 16
_MEMBER_BATCH_SIZE = 1 << 14


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 1_024,
) -> DataFrame:
    """Cluster documents, returning one row per integer key with ``class_id``, ``n_links`` and ``n_rows``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates, and
    ``class_id`` is the minimum key in the connected component. Texts are never truncated. A text shorter than the
    shingle size is a single shingle, and a null or blank text matches nothing. Rows with the same key are treated as
    one document (``n_rows`` counts them), and one of their texts is chosen deterministically. Rows with a null key
    and all other columns are ignored.
    """
    texts = docs.select(
        F.col(key_col).cast("long").alias("id"), F.col(text_col).alias("text")
    ).filter("id IS NOT NULL")

    def build_clusters() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, similarity))
        non_blank_df = sketches.filter("n_shingles > 0")
        fingerprint_groups = non_blank_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), salt_bitmask("id")
        )
        deduped_df = materialize(
            fingerprint_groups.join(
                sketches.select("id", "n_shingles", "signature"), "id"
            )
        )
        candidates = materialize(
            _with_cells(materialize(_find_candidates(deduped_df)), block_rows)
        )
        to_verify = materialize(_prune_candidates(candidates, similarity, block_rows))
        edges = materialize(_verify_candidates(texts, to_verify, similarity))

        link_counts = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(edges, "id", "root").withColumnRenamed(
            "node", "id"
        )
        clusters = (
            deduped_df.join(link_counts, "id", "left")
            .join(components, "id", "left")
            .select(
                "fingerprint",
                "salts",
                F.coalesce("lowest", "id").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
            )
        )
        clustered_df = join_salted(non_blank_df, clusters, "fingerprint", "id").select(
            "id", "class_id", "n_links", "n_rows"
        )
        blank_df = sketches.filter("n_shingles = 0").select(
            "id", F.col("id").alias("class_id"), F.lit(0), "n_rows"
        )
        return clustered_df.union(blank_df).withColumnRenamed("id", key_col)

    return materialize_result(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    Each row is compared using its own text, so no two output rows match. Null keys sort last within a cluster, ties
    on key are broken by a hash of the text, and duplicate blank rows are kept once. Duplicate or null keys require
    materializing the input with a surrogate row id. Texts are shuffled only if there are too many dropped ids to
    broadcast.
    """
    drop_id_col = unique_column_name(docs, "listed")
    surrogate_col = unique_column_name(docs, "number")
    n_rows, n_keys = docs.agg(F.count("*"), F.count_distinct(key_col)).first()
    id_col = key_col if n_keys == n_rows else surrogate_col
    df = (
        docs
        if id_col == key_col
        else materialize(
            docs.withColumn(surrogate_col, F.monotonically_increasing_id())
        )
    )
    clusters = cluster_near_duplicates(
        df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        similarity,
        "id",
    )
    if id_col == key_col:
        duplicates = clusters.filter("id != class_id")
    else:
        sort_key = F.struct(F.isnull(key_col), key_col, F.sha2(text_col, 256)).alias(
            "order"
        )
        keyed_df = clusters.join(
            df.select(F.col(surrogate_col).alias("id"), sort_key), "id"
        )
        canonical_df = keyed_df.groupBy("class_id").agg(
            F.min(F.struct("order", "id")).alias("first")
        )
        duplicates = clusters.join(
            canonical_df.groupBy("first.order").agg(F.min("first.id").alias("id")),
            "id",
            "anti",
        )
    drop_ids = broadcast_if_small(duplicates.select(F.col("id").alias(drop_id_col)))
    return df.join(drop_ids, F.col(id_col) == F.col(drop_id_col), "anti").drop(
        surrogate_col
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> list:
        shingles, offsets = similarity.shingle_sets(chunk)
        signatures = similarity.signatures(shingles, offsets)
        signature_lists = ragged.to_list_array(
            signatures.ravel(), np.arange(len(offsets)) * similarity.bands
        )
        return [fingerprints(shingles, offsets), np.diff(offsets), signature_lists]

    output_schema = "fingerprint binary, n_shingles long, signature array<long>"
    sketches = with_computed(texts, sanitize_utf8("text"), sketch_chunk, output_schema)
    max_sketch = F.max(F.struct("n_shingles", "fingerprint", "signature")).alias(
        "sketch"
    )
    return (
        sketches.groupBy("id")
        .agg(max_sketch, F.count("*").alias("n_rows"))
        .select("id", "n_rows", "sketch.*")
    )


def _find_candidates(deduped_df: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with those ``buckets`` and ``family``, the minimum id across them."""
    bands = deduped_df.select("id", F.posexplode("signature").alias("band", "value"))
    entries = bands.select("id", "band", F.xxhash64("band", "value").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("lowest"), salt_bitmask("id")
    )
    collisions = join_salted(entries, buckets.filter("size > 1"), "bucket", "id")
    buckets_by_doc = collisions.groupBy("id").agg(
        F.min("lowest").alias("family"),
        F.collect_list(F.struct("bucket", "band", "size")).alias("buckets"),
    )
    return deduped_df.drop("salts").join(buckets_by_doc, "id")


def _hash_range_index(n_ranges: Column) -> Column:
    """Map a row's id to one of ``n_ranges`` equal hash ranges. Ranges ensure a block overlaps only a few cells."""
    return F.floor(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / (1 << 32) * n_ranges)


def _with_cells(candidates: DataFrame, block_rows: int) -> DataFrame:
    weighted_rows = F.sum(F.greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(1)))
    families = candidates.groupBy("family").agg(
        F.ceil(weighted_rows / block_rows).alias("parts"), salt_bitmask("id")
    )
    cell = F.xxhash64("family", _hash_range_index(F.col("parts")))
    return (
        join_salted(candidates, families, "family", "id")
        .withColumn("cell", cell)
        .drop("family", "parts")
    )


def _prune_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Prune unlikely pairs, returning one row per document and ``other_cell`` that contains a plausible match."""
    member = F.struct("id", "cell", "signature").alias("member")
    entries = candidates.select("id", member, F.inline("buckets"))
    entries = entries.withColumn("blocks", F.ceil(F.col("size") / block_rows))
    blocks = entries.groupBy(
        "bucket", "band", "blocks", _hash_range_index(F.col("blocks")).alias("block")
    ).agg(F.collect_list("member").alias("members"))
    intra_block_df = blocks.select("band", "members", F.lit(0).alias("n_left"))
    is_left = F.col("block") < F.col("other")
    left, right = (
        F.first(F.when(side, F.col("members")), ignorenulls=True)
        for side in (is_left, ~is_left)
    )
    cross_block_df = (
        blocks.filter("blocks > 1")
        .withColumn(
            "other",
            F.explode(
                F.array_remove(
                    F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")
                )
            ),
        )
        .groupBy(
            "bucket", "band", F.least("block", "other"), F.greatest("block", "other")
        )
        .agg(F.concat(left, right).alias("members"), F.size(left).alias("n_left"))
        .filter("members IS NOT NULL")
        .select(intra_block_df.columns)
    )
    output_schema = "cell long, other_cell long, ids array<long>"
    matches = map_batches(
        intra_block_df.union(cross_block_df),
        partial(_prune_batches, similarity),
        output_schema,
    )
    cell_pairs = matches.groupBy("cell", "other_cell").agg(
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
    )
    to_verify = cell_pairs.select("cell", "other_cell", F.explode("ids").alias("id"))
    return to_verify.join(candidates.select("id", "fingerprint", "copies"), "id")


def _prune_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the first ``n_left`` members of each row with the rest, or compare all pairs if ``n_left`` is 0."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for row_slice in ragged.slice_by_weight(sizes, _MEMBER_BATCH_SIZE):
            offsets = ragged.lengths_to_offsets(sizes[row_slice])
            members = batch["members"][row_slice].flatten()
            row_idx, member_idx = ragged.segment_ids(offsets), np.arange(len(members))
            band, n_left = (
                batch[name][row_slice].to_numpy()[row_idx]
                for name in ("band", "n_left")
            )
            right_start = np.where(
                n_left == 0, member_idx + 1, offsets[row_idx] + n_left
            )
            n_pairs = np.where(
                member_idx < right_start, offsets[row_idx + 1] - right_start, 0
            )
            bands = (
                members.field("signature")
                .flatten()
                .to_numpy()
                .reshape(len(members), -1)
                .T.copy()
            )
            cells, cell_idx = np.unique(members.field("cell"), return_inverse=True)

            match_chunks = []
            for member_slice in ragged.slice_by_weight(n_pairs, _PAIR_BATCH_SIZE):
                left = np.repeat(member_idx[member_slice], n_pairs[member_slice])
                right = ragged.concat_ranges(
                    right_start[member_slice], n_pairs[member_slice]
                )
                left, right = similarity.plausible_pairs(bands, left, right, band[left])
                match_chunks.append(
                    pa.array(
                        np.r_[
                            left << 32 | cell_idx[right], right << 32 | cell_idx[left]
                        ]
                    ).unique()
                )
            match_keys = pa.concat_arrays(match_chunks).unique().to_numpy()
            matched = members.take(match_keys >> 32)
            table = pa.table(
                {
                    "cell": matched.field("cell"),
                    "other_cell": cells[match_keys & 0xFFFFFFFF],
                    "ids": matched.field("id"),
                }
            )
            grouped = table.group_by(
                ["cell", "other_cell"], use_threads=False
            ).aggregate([("ids", "list")])
            yield from grouped.rename_columns({"ids_list": "ids"}).to_batches()


def _verify_candidates(
    texts: DataFrame, to_verify: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare shingle sets exactly, returning one row per cell pair and matched document.

    ``n_links`` is the document's match count within the cell pair, and ``root`` is the minimum id in its connected
    component within that pair.
    """

    def shingle_chunk(chunk: pa.Array) -> list[pa.Array]:
        shingle_sets = similarity.shingle_sets(chunk)
        return [fingerprints(*shingle_sets), ragged.to_binary_array(*shingle_sets)]

    candidate_texts = texts.join(
        broadcast_if_small(to_verify.select("id")), "id", "semi"
    )
    shingles_df = with_computed(
        candidate_texts,
        sanitize_utf8("text"),
        shingle_chunk,
        "fingerprint binary, shingles binary",
    ).drop("text")
    tiles = (
        shingles_df.dropDuplicates(["id", "fingerprint"])
        .join(to_verify, ["id", "fingerprint"])
        .select(
            F.least("cell", "other_cell").alias("left_cell"),
            F.greatest("cell", "other_cell").alias("right_cell"),
            (F.col("cell") > F.col("other_cell")).alias("is_right"),
            "id",
            "copies",
            "shingles",
        )
    )
    output_schema = "id long, root long, n_links long"
    return map_groups(
        tiles,
        ["left_cell", "right_cell"],
        partial(_verify_tile, similarity),
        output_schema,
    )


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("is_right")
    ids, copies, is_right = (
        tile[name].to_numpy() for name in ("id", "copies", "is_right")
    )
    data, offsets = ragged.flat_bytes(tile["shingles"].combine_chunks())
    left = slice(0, len(ids) - is_right.sum())
    right = slice(left.stop, len(ids)) if is_right.any() else left
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[left, right] = similarity.links(
        data.view(np.uint64), offsets // 8, left, right
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    n_links = np.einsum("ij,j->i", adjacency, copies)
    roots = ids.copy()
    unvisited = n_links > 0
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"id": ids, "root": roots, "n_links": n_links}).filter(n_links > 0)
