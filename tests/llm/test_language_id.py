import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.llm import jobs, language_id, lattice
from cardpulse.llm.lattice import STRETCH_BYTES, Lattice, PieceTrie
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.texts import collect_column, documents, make_prose
from tests.support import collect_sorted_rows

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"aa",
    b"ba",
    b"abab",
    b"bbb",
    b"aabba",
]
TRIE = PieceTrie(PIECES)
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2)

# Synthetic test languages. The first two share the same alphabet.
LANGUAGES = {
    "aa": "the ing and ion".split(),
    "bb": "het gin dan noi".split(),
    "cc": "да ни про сть".split(),
}


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.mark.parametrize("stretch_bytes", [STRETCH_BYTES, 3, 1])
@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text("aabbc", min_size=1, max_size=8), min_size=1, max_size=5))
def test_forward_backward_matches_sum_over_all_segmentations(stretch_bytes, words):
    model_ids = np.arange(len(words)) % 2
    likelihoods = []
    counts = np.zeros_like(PROBABILITIES)
    for weight, (word, model_id) in enumerate(zip(words, model_ids), 1):
        segmentations = list(enumerate_segmentations(word.encode()))
        segmentation_probs = np.array(
            [
                PROBABILITIES[:, segmentation].prod(axis=1)
                for segmentation in segmentations
            ]
        )
        likelihoods.append(segmentation_probs.sum(axis=0))
        for segmentation, prob in zip(segmentations, segmentation_probs[:, model_id]):
            np.add.at(
                counts[model_id],
                segmentation,
                weight * prob / likelihoods[-1][model_id],
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lattice, "STRETCH_BYTES", stretch_bytes)
        segmentations = Lattice(pa.array(words), TRIE)
        assert segmentations.log_likelihoods(np.log(PROBABILITIES)) == pytest.approx(
            np.log(likelihoods)
        )
        assert segmentations.expected_counts(
            np.log(PROBABILITIES), model_ids, np.arange(len(words)) + 1
        ) == pytest.approx(counts)


def test_long_word_likelihood_matches_reference_forward_algorithm(ranks):
    word = "".join(
        random.Random(1).choices(["the", "ing", "про", "ation", "漢", "aaaa"], k=1_400)
    ).encode()
    log_probs = dict(
        zip(ranks, np.log(np.random.default_rng(1).dirichlet(np.ones(len(ranks)))))
    )
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - 99, 0), end)
            if word[start:end] in log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[word[start:end]] for start in starts]
            )
        )
    log_likelihoods = Lattice(pa.array([word]), PieceTrie(list(ranks))).log_likelihoods(
        np.array([list(log_probs.values())])
    )
    assert len(word) > 5_000 and log_likelihoods[0, 0] == pytest.approx(
        forward[-1], rel=1e-12
    )


def test_very_long_word_is_scored_without_truncation():
    length = 50 * STRETCH_BYTES + 7
    scores = Lattice(pa.array(["c" * length]), TRIE).log_likelihoods(
        np.log(PROBABILITIES)
    )
    assert scores[0] == pytest.approx(length * np.log(PROBABILITIES[:, ord("c")]))


def labelled(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark, ranks):
    rows = [
        (make_prose(seed, 60, syllables), language)
        for language, syllables in LANGUAGES.items()
        for seed in range(10)
    ]
    return language_id.fit(
        labelled(spark, [*rows, (None, "aa"), ("12 34", "bb"), ("no language", None)]),
        ranks,
    )


def test_classifies_short_held_out_texts(spark, model):
    texts = [
        make_prose(seed, 2, syllables).title()
        for syllables in LANGUAGES.values()
        for seed in range(100, 120)
    ]
    predicted = collect_column(
        language_id.with_language(documents(spark, texts), model), "lang_pred"
    )
    assert predicted == [language for language in LANGUAGES for _ in range(20)]


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(
    spark, model
):
    mostly_bb = f"{make_prose(1, 30_000, LANGUAGES['aa'])} {make_prose(2, 90_000, LANGUAGES['bb'])}"
    texts = [
        None,
        "",
        " 12 … €😀 ",
        mostly_bb,
        "theing",
        "theing",
        "hetgin" * 50_000,
        "漢字",
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit("cc"), "score": F.lit("stale")}
    )
    rows = language_id.with_language(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows[:-1]] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "aa",
        "bb",
    ]
    assert rows[-1].lang_pred in LANGUAGES
    assert [row.score for row in rows[:3]] == [0, 0, 0] and all(
        1 / 3 <= row.score <= 1 for row in rows[3:]
    )
    assert collect_column(
        language_id.with_language(documents(spark, [None]), model), "lang_pred"
    ) == ["und"]


def test_breaks_ties_alphabetically_by_language(spark):
    model = language_id.fit(
        labelled(spark, [("cd", "zz"), ("cd", "yy")]), PIECES, rounds=1
    )
    [(language, score)] = collect_sorted_rows(
        language_id.with_language(documents(spark, ["cd"]), model), "lang_pred", "score"
    )
    assert language == "yy" and math.isclose(score, 0.5)


def test_handles_empty_training_and_prediction_input(spark, model):
    untrained_model = language_id.fit(labelled(spark, []), PIECES)
    assert collect_column(
        language_id.with_language(documents(spark, ["words"]), untrained_model),
        "lang_pred",
    ) == ["und"]
    assert language_id.with_language(documents(spark, []), model).collect() == []


def test_job_accuracy_on_held_out_split(spark, medium_data):
    docs = jobs.read_table(spark, medium_data, "documents").select("doc_id", "lang")
    rows = docs.join(
        jobs.language_predictions(spark, medium_data), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
