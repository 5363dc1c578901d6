import random
from collections import Counter
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import jobs, toxicity
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    apply_random_edits,
    make_prose,
)

# Synthetic placeholder insults, keyed by increasing severity grade.
INSULTS = {
    0: [],
    1: ["grumpf", "snarkle"],
    2: ["blorgh", "crudwick"],
    5: ["vrathsk", "skrunge"],
}


def make_labelled_rows(seeds: range) -> list[tuple[int, str, int]]:
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        grade = list(INSULTS)[seed % 4]
        words = make_prose(seed, rng.randint(30, 120)).split() + (
            rng.choices(INSULTS[grade], k=3) if grade else []
        )
        rows.append((seed, " ".join(rng.sample(words, len(words))), grade))
    return rows


def table(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        *make_labelled_rows(range(5)),
        (900, None, 0),
        (901, "no label", None),
        (None, "x", 5),
    ]
    train_df = table(spark, make_labelled_rows(range(400)) + edge_case_rows)
    return toxicity.fit(train_df, train_df)


def test_predicts_held_out_grades_and_severity(spark, model):
    held_out = make_labelled_rows(range(1_000, 1_200))
    rows = (
        toxicity.with_severity(table(spark, held_out), model)
        .orderBy("doc_id")
        .collect()
    )
    true_grades = np.array([grade for *_, grade in held_out])
    assert np.mean([row.grade for row in rows] == true_grades) >= 0.95
    assert [row.toxic for row in rows] == (true_grades > 0).tolist()
    severity = np.array([row.expected_severity for row in rows])
    assert [
        severity[true_grades == grade].mean() for grade in INSULTS
    ] == pytest.approx(list(INSULTS), abs=0.3)
    assert severity == pytest.approx(
        [np.dot(row.grade_probabilities, list(INSULTS)) for row in rows]
    )
    assert [sum(row.grade_probabilities) for row in rows] == pytest.approx(
        [1] * len(rows)
    )


def test_model_has_shared_sparse_weights_and_increasing_thresholds(model):
    assert model.grades.tolist() == list(INSULTS)
    assert len(model.thresholds) == 3 and np.all(np.diff(model.thresholds) > 0)
    assert model.weights.ndim == 1 and np.sum(model.weights > 0.2) <= 6 * (
        1 + len(toxicity.STEM_BYTES)
    )


def test_handles_edge_case_long_and_duplicate_texts_with_column_collisions(
    spark, model
):
    long_text = make_prose(7, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} vrathsk skrunge",
        *["“VRATHSKING”, you Skrunges!"] * 2,
    ]
    docs = documents(spark, texts).withColumns(
        {"toxic": F.lit("stale"), "keep": F.lit(0)}
    )
    assert (
        collect_column(toxicity.with_severity(docs, model), "toxic")
        == [False] * (len(texts) - 3) + [True] * 3
    )
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:-3]
    assert toxicity.with_severity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labelled",
    [[], [(1, "grumpf", 1), (2, "snarkle", 1)]],
    ids=["no labels", "one grade"],
)
def test_flags_nothing_with_fewer_than_two_grades(spark, labelled):
    model = toxicity.fit(table(spark, labelled), table(spark, labelled))
    assert collect_column(
        toxicity.with_severity(documents(spark, ["grumpf", None]), model), "toxic"
    ) == [False, False]


def test_flags_nothing_when_training_texts_are_null_or_empty(spark):
    train_df = table(spark, [(1, None, 1), (2, "", 0), (3, None, 1)])
    scored_df = toxicity.with_severity(
        documents(spark, ["any", None]), toxicity.fit(train_df, train_df)
    )
    assert collect_column(scored_df, "toxic") == [False, False]


def fit_and_predict(spark, labelled, held_out, **options) -> list[bool]:
    train_df = table(spark, labelled)
    return collect_column(
        toxicity.with_severity(
            table(spark, held_out), toxicity.fit(train_df, train_df, **options)
        ),
        "toxic",
    )


def make_rows_with_insults(
    insults: list[str], seeds: range
) -> list[tuple[int, str, int]]:
    """Build one toxic row per synthetic insult and clean rows for the remaining seeds."""
    pairs = zip_longest(seeds, insults, fillvalue="")
    return [
        (seed, f"{make_prose(seed % 20, 40)} {seed} {insult}", int(bool(insult)))
        for seed, insult in pairs
    ]


def test_learns_insults_despite_duplicates_of_long_toxic_text(spark):
    insults = [f"q{i:03}" for i in range(10)]
    duplicates = [
        (doc_id, f"{make_prose(77, 5_000)} {insults[0]}", 1)
        for doc_id in range(5_000, 5_200)
    ]
    labelled = make_rows_with_insults(insults * 10, range(900)) + duplicates
    held_out = make_rows_with_insults(insults, range(1_000, 1_100))
    assert fit_and_predict(spark, labelled, held_out) == [
        bool(grade) for *_, grade in held_out
    ]


def test_training_sample_deduplicates_texts_using_majority_grade(spark):
    duplicates = [
        (doc_id, "good morning", int(doc_id == 5_000)) for doc_id in range(5_000, 9_000)
    ]
    labelled = make_rows_with_insults(["grumpf"] * 5, range(49)) + duplicates
    held_out = [
        *make_rows_with_insults(["grumpf"], range(1_000, 1_002)),
        duplicates[-1],
    ]
    assert fit_and_predict(spark, labelled, held_out, max_labelled=50) == [
        True,
        False,
        False,
    ]


def test_training_sample_drops_longest_texts_when_over_byte_limit(spark):
    short_rows = make_rows_with_insults(["grumpf"] * 5, range(49))
    long_rows = [
        (doc_id, f"{doc_id} {'snarkle ' * 500}", 1) for doc_id in range(5_000, 5_003)
    ]
    held_out = [*make_rows_with_insults(["grumpf"], range(1_000, 1_002)), long_rows[0]]
    n_bytes = sum(len(text.encode()) for _, text, _ in short_rows)
    assert fit_and_predict(spark, short_rows + long_rows, held_out) == [
        True,
        False,
        True,
    ]
    assert fit_and_predict(
        spark, short_rows + long_rows, held_out, max_labelled_bytes=n_bytes
    ) == [True, False, False]


@pytest.mark.parametrize("n_edits", [0, 1], ids=["exact copies", "near copies"])
def test_large_toxic_duplicate_cluster_does_not_change_other_predictions(
    spark, n_edits
):
    insults = [f"q{i:03}" for i in range(13)]
    text = make_prose(77, 200)
    labelled = make_rows_with_insults(insults * 5, range(600))
    held_out = make_rows_with_insults(insults, range(1_000, 1_100))
    cluster_rows = [
        (doc_id, f"{apply_random_edits(text, doc_id, n_edits)} {insults[0]}", 1)
        for doc_id in range(5_000, 5_300)
    ]
    expected = [bool(grade) for *_, grade in held_out]
    assert (
        fit_and_predict(spark, labelled + cluster_rows, held_out)
        == fit_and_predict(spark, labelled, held_out)
        == expected
    )


def test_thousands_of_rare_insults_are_all_learned(spark):
    insults = [f"{chr(ord('q') + i // 1_000)}{i % 1_000:03}" for i in range(4_201)]
    labelled = make_rows_with_insults(insults * 2, range(16_000))
    held_out = make_rows_with_insults(insults, range(20_000, 25_000))
    assert fit_and_predict(spark, labelled, held_out) == [
        bool(grade) for *_, grade in held_out
    ]


def reference_features(words: list[str]) -> dict[tuple, float]:
    counts = Counter(
        (size, word[:size]) for word in words for size in (None, *toxicity.STEM_BYTES)
    )
    return {feature: count**0.5 for feature, count in counts.items()}


def test_four_grade_model_matches_reference_ordinal_regression(spark):
    rng = random.Random(4)
    vocabulary = ["grumpf", "grumpy", "snarkle", "vrathsk", "tea", "morning"]
    texts = sorted(
        {" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(300)}
    )
    latent_scores = [
        text.count("grump") + 2 * text.count("vrathsk") + rng.gauss(0, 1.5)
        for text in texts
    ]
    grades = np.searchsorted([1, 3, 5], latent_scores)
    doc_features = [reference_features(text.split()) for text in texts]
    features = list({feature: None for values in doc_features for feature in values})
    design_matrix = np.array(
        [[values.get(feature, 0) for feature in features] for values in doc_features]
    )
    design_matrix = np.c_[
        design_matrix, np.log1p([len(text.split()) for text in texts])
    ]
    design_matrix -= design_matrix.mean(axis=0)

    def predict_probabilities(param_batch: np.ndarray) -> np.ndarray:
        cumulative_probs = 1 / (
            1
            + np.exp(
                (param_batch[:, :-3] @ design_matrix.T)[..., None]
                - param_batch[:, None, -3:]
            )
        )
        return np.diff(cumulative_probs, prepend=0, append=1)

    def compute_losses(param_batch: np.ndarray) -> np.ndarray:
        penalties = 0.3 * param_batch[:, :-4].sum(axis=1) + param_batch[:, -4] ** 2
        return penalties - np.log(
            predict_probabilities(param_batch)[:, np.arange(len(texts)), grades]
        ).sum(axis=1)

    # Projected gradient descent with momentum, using finite-difference gradients.
    params = prev_params = np.r_[np.zeros(design_matrix.shape[1]), -1, 0, 1]
    perturbations = 1e-5 * np.eye(len(params))
    lower_bounds = np.r_[np.zeros(len(features)), [-np.inf] * 4]
    for _ in range(1_000):
        lookahead = params + 0.97 * (params - prev_params)
        gradient = (
            compute_losses(lookahead + perturbations)
            - compute_losses(lookahead - perturbations)
        ) / 2e-5
        prev_params = params
        params = np.maximum(lookahead - 1e-3 * gradient, lower_bounds)
    train_df = table(spark, zip(range(len(texts)), texts, grades.tolist()))
    assert toxicity.fit(train_df, train_df).judge(pa.array(texts), 0.25)[
        0
    ] == pytest.approx(predict_probabilities(params[None])[0], abs=0.01)


def test_score_is_independent_of_insult_position_in_long_text(model):
    positions = [0, 254, 255, 256, 511, 512, 1_023, 1_279, 1_280]
    texts = [
        f"{'and ' * position} blorgh crudwick {'and ' * (1_280 - position)}"
        for position in positions
    ]
    probabilities, is_toxic = model.judge(pa.array(texts), 0.25)
    assert is_toxic.all() and probabilities == pytest.approx(
        np.tile(probabilities[0], (len(positions), 1))
    )


@pytest.fixture(scope="module")
def corpus(spark, large_data):
    """Return a model trained on 75% of the labelled documents, and the held-out set with a ``truth`` column."""
    docs, labels = (
        jobs.read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    held_out_df = docs.join(
        labels.filter(is_held_out).select(
            "doc_id", (F.col("toxic") == 1).alias("truth")
        ),
        "doc_id",
    )
    return toxicity.fit(docs, labels.filter(~is_held_out)), held_out_df


def test_detects_toxic_passages_in_long_texts_with_few_false_positives(corpus):
    (model, held_out_df), rng = corpus, random.Random(9)
    rows = held_out_df.orderBy("doc_id").collect()
    clean_texts, toxic_texts = (
        [row.text for row in rows if row.truth == label] for label in (False, True)
    )
    clean_docs = [rng.sample(clean_texts, 56) for _ in range(100)]
    toxic_docs = [
        [*passages[:30], rng.choice(toxic_texts), *passages[30:]]
        for passages in clean_docs
    ]
    assert (
        np.mean([len(" ".join(passages).split()) for passages in clean_docs]) > 20_000
    )
    false_positive_rate, recall = (
        model.judge(pa.array(map("\n".join, docs)), 0.25)[1].mean()
        for docs in (clean_docs, toxic_docs)
    )
    assert false_positive_rate <= 0.05 and recall >= 0.8


def test_held_out_accuracy_on_the_corpus(corpus):
    model, held_out_df = corpus
    confusion_df = (
        toxicity.with_severity(held_out_df, model).groupBy("truth", "toxic").count()
    )
    counts = {row[:2]: row[2] for row in confusion_df.collect()}
    assert counts[True, True] >= 0.9 * (
        counts[True, True] + counts.get((True, False), 0)
    )
    assert counts.get((False, True), 0) <= 0.01 * counts[False, False]


def test_job_grades_every_document(spark, small_data):
    n_documents = jobs.read_table(spark, small_data, "documents").count()
    assert jobs.toxicity_grades(spark, small_data).dropna().count() == n_documents
