"""Jobs that run the operators with production settings on the full tables in a corpus directory.

The directory holds the Parquet datasets ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations``.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import (
    bpe,
    chat_format,
    jaccard_join,
    language_id,
    license_scan,
    neighbours,
    packing,
    quality,
    source_divergence,
    token_lengths,
    toxicity,
    url_filter,
    vector_codes,
)
from cardpulse.llm.url_filter import ALLOW, BLOCK, UrlRule
from cardpulse.llm.vocabulary import read_ranks
from cardpulse.operators.skew import skewed_lookup_join
from cardpulse.sources.scratch import materialize

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

#: The usual size of a Parquet row group, which cannot be split.
_SMALL_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file across all cores to avoid processing it in one task."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and not docs.filter(F.col("_metadata.file_size") < _SMALL_FILE_BYTES).isEmpty()
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: tuple[UrlRule, ...] = URL_RULES
) -> DataFrame:
    """Allow or block each page. Pages that match no rule are classified by a model trained on rule-labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.label_by_rules(pages, rules))
    return url_filter.with_verdict(pages, rules, model).drop("url")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document by exact phrase match (the baseline) and by similarity to known notices."""
    return license_scan.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places.word").alias("first_word"),
        F.array_max("phrase_places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrase_places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours, scored by distance, of vectors whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours_df = neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums for auditing a token store."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), bpe.Tokenizer.read(ranks_path)
    ).select(
        "doc_id",
        (F.length("token_ids") / bpe.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model with one grade per distinct value of ``labels.toxic``."""
    return toxicity.fit(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected severity, grade and toxicity flag for each document."""
    scored_df = toxicity.with_severity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", "expected_severity", "grade", "toxic")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether all rules pass."""
    docs = read_documents(spark, data_dir)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    evaluated_df = quality.with_verdict(
        docs, quality.plan_cascade(docs), report=metric_cols
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join.cluster_near_duplicates(read_documents(spark, data_dir)).drop(
        "n_rows"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with its loss mask spans."""
    return chat_format.format_conversations(
        read_table(spark, data_dir, "conversations")
    )


def conversation_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format and re-parse all conversations and any ``extra_turns``, and return checksums of the training input."""
    turns_df = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns is not None:
        turns_df = turns_df.unionByName(extra_turns)
    return chat_format.parse_conversations(chat_format.format_conversations(turns_df))


def language_predictions(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Predict each document's language. A 20% ``held_out`` split is excluded from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.fit(docs.filter(~F.col("held_out")), read_ranks(ranks_path))
    return language_id.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def build_token_batches(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """BPE-encode documents into padded batches, using 2-byte ids if the vocabulary fits and 4-byte ids otherwise."""
    tokenizer = bpe.Tokenizer.read(ranks_path)
    id_bytes = 2 if tokenizer.n_ids < 2**16 else 4
    encoded_df = bpe.encode(docs, tokenizer, packed=True, id_bytes=id_bytes)
    return packing.pack(
        encoded_df, pad_id=tokenizer.n_ids, id_bytes=id_bytes
    ).withColumnRenamed("keys", "doc_ids")


def training_batches(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into batches that minimize padding."""
    return build_token_batches(read_documents(spark, data_dir), ranks_path)


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary divergence between sources of the same language, and each source's overrepresented terms."""
    return source_divergence.compute_source_divergence(read_documents(spark, data_dir))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid vectors to 4-byte codes, reporting per-vector and per-label error and the codebook checksum."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = vector_codes.fit(vectors)
    encoded_df = materialize(
        vector_codes.encode(vectors, codebooks)
        .filter("code IS NOT NULL")
        .drop("embedding")
    )
    label_errors = encoded_df.groupBy("label").agg(
        F.expr("if(every(error IS NOT NULL), try_sum(error), NULL) AS label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return skewed_lookup_join(encoded_df, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2_048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counter = token_lengths.TokenCounter.read(tokenizer_path)
    return token_lengths.with_token_counts(
        read_documents(spark, data_dir), counter
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
