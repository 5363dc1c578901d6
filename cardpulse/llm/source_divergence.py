"""Measure how each source's term distribution diverges from those of other sources in the same language.

Texts are scanned once into sparse counts per language, source and term, which are shuffled once. Distributions are
smoothed and stored as fixed-point integers (parts per billion), so results are exact and independent of partitioning.

Terms absent from a source produce no rows: they all have the same smoothed probability, the source's *floor*. Sources
are compared pairwise in tiles with a bounded number of terms and sources, and tasks emit only per-tile partial sums.
"""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.batches import (
    PIECE_BYTES,
    map_batches,
    map_groups,
    pieces,
    sanitize_utf8,
)
from cardpulse.operators.skew import broadcast_if_small, lookup_join
from cardpulse.sources.scratch import materialize

#: Fixed-point scale. A distribution's shares (scaled probabilities) sum to approximately this value.
SCALE = 1_000_000_000

#: Lowercases ASCII letters and maps all other ASCII characters to spaces. Non-ASCII bytes remain part of terms.
_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
).lower()

#: A task merges its buffered counts after this many new rows, and flushes them if at least this many remain.
_HELD_COUNTS = 400_000

_GROUP_KEYS = ["lang", "source"]


def terms_of(text: bytes) -> Counter[bytes]:
    """Count term frequencies in a UTF-8 text. Long texts are split in chunks to bound the size of the term list."""
    normalized = text.translate(_TRANSLATION)
    counts = Counter()
    start = 0
    while start < len(normalized):
        stop = normalized.find(b" ", start + PIECE_BYTES) + 1 or len(normalized)
        counts.update(normalized[start:stop].split())
        start = stop
    return counts


def term_counts(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = 30,
) -> DataFrame:
    """Count occurrences per ``lang``, ``source`` and ``term`` (``n``), along with the language-wide count (``lang_n``).

    A term is a run of letters and non-ASCII characters. Terms whose document frequency within the language is below
    ``min_documents`` are dropped. Each source also gets a sentinel row with an empty term and a zero count.
    """
    texts = docs.select(
        *(
            sanitize_utf8(F.col(name).cast("string")).alias(alias)
            for name, alias in zip((lang, source), _GROUP_KEYS)
        ),
        sanitize_utf8(text).cast("binary").alias("text"),
    )
    partial_counts = map_batches(
        texts,
        _count_terms,
        "lang string, source string, term string, n long, documents long",
    )
    counts = partial_counts.repartition("lang", "term").groupBy(
        "lang", "term", "source"
    )
    counts = counts.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    lang_term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_n": F.sum("n").over(lang_term_window),
        "documents": F.sum("documents").over(lang_term_window),
    }
    filtered = counts.withColumns(totals).filter(
        (F.col("documents") >= min_documents) | (F.col("term") == "")
    )
    return filtered.select(*_GROUP_KEYS, "term", "n", "lang_n")


def compute_source_divergence(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    tile_terms: int = 128,
    tile_sources: int = 64,
) -> DataFrame:
    """Return two rankings of ``item`` and ``value`` per ``lang`` and ``source``, identified by ``part``:

    - ``pair``: every other source in the language, with the L1 distance between the two term distributions.
    - ``term``: the source's ``top_terms`` most overrepresented terms, by share minus language-wide share.

    Given a vocabulary of V terms with N occurrences, count n has share ``1 + SCALE * (n + smoothing) // (N + smoothing * V)``.
    ``rank`` is one-based, ordered by descending value with ties broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string, and texts are never truncated. A source with no terms
    still gets its pairs, with distance 0 if the language's vocabulary is empty. Duplicate rows are all counted, other
    columns are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be a positive integer")

    def compute_share(count: str, total: str) -> Column:
        # Use decimals because the product overflows a long at ten billion occurrences.
        scaled = f"cast({count} + {smoothing} AS decimal(20)) * {SCALE}"
        return F.expr(f"1 + {scaled} div greatest({total} + {smoothing} * n_terms, 1)")

    counts = materialize(term_counts(docs, lang, source, text, min_documents))
    sources = materialize(
        _compute_source_totals(counts).withColumn("floor", compute_share("0", "total"))
    )
    shares = lookup_join(
        counts.filter("n > 0"), broadcast_if_small(sources), _GROUP_KEYS, "inner"
    ).withColumns(
        {
            "share": compute_share("n", "total"),
            "lang_share": compute_share("lang_n", "lang_total"),
        }
    )
    overrepresented = shares.selectExpr(
        *_GROUP_KEYS, "term AS item", "share - lang_share AS value"
    ).filter("value > 0")
    pairs = _rank_items(
        _compute_pairwise_distances(shares, sources, tile_terms, tile_sources), "pair"
    )
    return pairs.union(
        _rank_items(overrepresented, "term").filter(F.col("rank") <= top_terms)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_new = [], 0
    for docs in (batch[chunk] for batch in batches for chunk in pieces(batch["text"])):
        buffer.append(_count_document_terms(docs))
        n_new += len(buffer[-1])
        if n_new >= _HELD_COUNTS:
            buffer, n_new = [_merge_counts(buffer)], 0
            if len(buffer[0]) >= _HELD_COUNTS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _count_document_terms(docs: pa.RecordBatch) -> pa.Table:
    """Return one row of counts per document and term, including the empty sentinel term."""
    terms, counts, sizes = [], [], []
    for term_freqs in map(terms_of, docs["text"].to_pylist()):
        term_freqs[b""] = 0
        terms.extend(term_freqs)
        counts.extend(term_freqs.values())
        sizes.append(len(term_freqs))
    doc_indices = np.repeat(np.arange(len(docs)), sizes)
    return pa.table(
        {
            **{name: docs[name].take(doc_indices) for name in _GROUP_KEYS},
            "term": pa.array(terms, pa.binary()).view(pa.string()),
            "n": pa.array(counts, pa.int64()),
            "documents": np.ones(len(terms), np.int64),
        }
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by(
        [*_GROUP_KEYS, "term"], use_threads=False
    )
    return grouped.aggregate([("n", "sum"), ("documents", "sum")]).rename_columns(
        counts[0].column_names
    )


def _compute_source_totals(counts: DataFrame) -> DataFrame:
    """Return each source's ``total`` occurrences, with its language's ``lang_total``, ``n_sources`` and ``n_terms``."""
    source_totals = counts.groupBy(_GROUP_KEYS).agg(F.sum("n").alias("total"))
    lang_totals = counts.groupBy("lang").agg(
        F.sum("n").alias("lang_total"),
        F.count_if(F.col("term") == "").alias("n_sources"),
        (F.count_distinct("term") - 1).alias("n_terms"),
    )
    return lookup_join(source_totals, lang_totals, ["lang"], "inner")


def _compute_pairwise_distances(
    shares: DataFrame, sources: DataFrame, tile_terms: int, tile_sources: int
) -> DataFrame:
    """Compute L1 distances by tile. Terms hash to blocks and sources to panels; a tile is one block of a panel pair."""
    n_blocks = F.greatest(F.ceil(F.col("n_terms") / tile_terms), F.lit(1))
    n_panels = F.ceil(F.col("n_sources") / tile_sources)

    def explode_range(stop: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), stop - 1))

    entries = shares.select(
        *_GROUP_KEYS,
        "n_sources",
        "term",
        "share",
        F.pmod(F.xxhash64("term"), n_blocks).alias("block"),
    )
    floors = sources.select(
        *_GROUP_KEYS,
        "n_sources",
        "n_terms",
        "floor",
        explode_range(n_blocks).alias("block"),
    )
    tiles = (
        entries.unionByName(floors, allowMissingColumns=True)
        .withColumn("panel", F.pmod(F.xxhash64("source"), n_panels))
        .withColumn("other", explode_range(n_panels))
        .withColumns(
            {"left": F.least("panel", "other"), "right": F.greatest("panel", "other")}
        )
        .drop("n_sources")
    )
    schema = "lang string, source string, item string, value long"
    partial_sums = map_groups(
        tiles, ["lang", "block", "left", "right"], _compute_tile_distances, schema
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise L1 distances between its sources.

    Block 0 adds a baseline: the difference between the two floors for every term in the language. Each tile then
    corrects that baseline for the terms it contains.
    """
    sources = tile.filter(tile["term"].is_null())
    entries = tile.filter(tile["term"].is_valid())
    floors, panels, other_panels = (
        sources[name].to_numpy() for name in ("floor", "panel", "other")
    )
    terms = entries["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(floors[:, None], len(terms.dictionary), axis=1)
    row_indices = pc.index_in(entries["source"], sources["source"].combine_chunks())
    shares[row_indices.to_numpy(), terms.indices.to_numpy()] = entries[
        "share"
    ].to_numpy()

    floor_weight = (
        sources["n_terms"][0].as_py() if tile["block"][0].as_py() == 0 else 0
    ) - len(terms.dictionary)
    distances = np.stack(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    distances += floor_weight * np.abs(floors[:, None] - floors)
    source_indices, item_indices = np.nonzero(
        (other_panels[:, None] == panels) & ~np.eye(len(floors), dtype=bool)
    )
    pairs = (
        sources.select(_GROUP_KEYS)
        .take(source_indices)
        .append_column("item", sources["source"].take(item_indices))
    )
    return pairs.append_column(
        "value", pa.array(distances[source_indices, item_indices])
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
