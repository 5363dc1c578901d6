import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardpulse.sources.scratch import materialize, create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, make_prose
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOCS = [(doc_id, make_prose(doc_id, 100), None) for doc_id in range(40)] + [
    (40, make_prose(40, 30_000), "xx")
]
# The last two words are synthetic placeholders for toxic terms.
TOXIC_DOCS = [
    (doc_id, f"{make_prose(doc_id, 100)} grumpf snarkle", "xx")
    for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "xx"),
    (201, apply_random_edits(CLEAN_DOCS[1][1], 1, 1), "xx"),
    CLEAN_DOCS[2],
]
LOW_QUALITY_DOCS = [
    (doc_id, text, "xx")
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "spam " * 100], 300)
]


def corpus(spark, folder, docs, labels) -> str:
    conflicting_columns = dict.fromkeys(
        ["keep", "kept", "toxic", "key", "id", "class_id", "n_tokens", "fields"],
        F.lit("mine"),
    )
    create_small_dataframe(spark, docs, SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, *_ in (CLEAN_DOCS + TOXIC_DOCS)[::2]
    ]
    return corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS,
        labels,
    )


def test_each_stage_removes_only_its_target_documents(spark, folder):
    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected_docs in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS,
        ],
    ):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        assert collect_sorted_rows(docs, "doc_id", "text") == sorted(
            row[:2] for row in expected_docs
        )
    batches_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(batches_df) == collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, folder)
    )
    sequences_df = batches_df.selectExpr(
        "inline(arrays_zip(doc_ids, token_starts)) AS (doc_id, token_start)"
    )
    assert collect_sorted_rows(sequences_df.filter("token_start = 0"), "doc_id") == [
        row[:1] for row in CLEAN_DOCS
    ]


@pytest.mark.parametrize(("number", "n_rows"), [(0, 0), (1, 4), (2, 3), (3, 1)])
def test_each_stage_handles_unfiltered_nulls_and_duplicates(
    spark, folder, number, n_rows
):
    docs = create_small_dataframe(
        spark,
        [(1, None, None), (1, None, None), (2, "", None), (None, "text", None)],
        SCHEMA,
    )
    assert (
        len(corpus_pipeline.STAGES[number][1](spark, docs, folder).collect()) == n_rows
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [], [])).collect() == []
