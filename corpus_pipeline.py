"""Build training batches from raw documents: quality and toxicity filtering, near-duplicate removal, packing.

Cheap filters run first to reduce the input to the similarity join and the tokenizer. Each stage's output is
written as Parquet under ``spark.checkpoint.dir``, so it survives executor loss.
"""

from pyspark.sql import DataFrame, SparkSession

from cardpulse.llm import jaccard_join, jobs, quality, toxicity
from cardpulse.sources.scratch import materialize, materialize_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are rejected as too short."""
    return quality.filter_by_quality(docs, quality.plan_cascade(docs))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Without labels, keep all."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates.

    Rows with duplicate or null IDs are compared by their own text. Null and blank texts never count as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into padded batches. Long texts span multiple sequences; null or empty texts produce none."""
    return jobs.build_token_batches(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("ngram_jaccard_join", keep_one_per_class),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``.

    The filters evaluate the full text and preserve all columns, regardless of name. Duplicate rows are filtered
    identically and collapsed during near-duplicate removal. The result is empty if no documents remain.
    """

    def build_batches() -> DataFrame:
        docs = jobs.read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, build_batches)
