"""Toxicity grading by cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and ordered thresholds split the score range into grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``. The features are words and word prefixes, which generalise a stem to
unseen forms. Their weights are sparse and non-negative, so an insult is not outweighed by harmless words around it.

Small weights on ordinary words would accumulate without bound in a long text. Each text is therefore scored in
overlapping windows that cover all of it, and gets its maximum window score minus a multiple-testing correction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm import ragged
from cardpulse.llm.batches import (
    map_batches,
    pieces,
    sanitize_utf8,
    where_computed,
    with_computed,
)
from cardpulse.llm.optimize import minimize, sigmoid
from cardpulse.llm.words import LETTERS_AND_DIGITS, Words, normalize_texts
from cardpulse.sources.scratch import materialize, scratch_scope

#: Lengths, in bytes, of the word prefixes used as additional features.
STEM_BYTES = (4, 5, 6, 7)

#: Number of words between window starts. The window size is twice the stride.
WINDOW_STRIDE = 256

#: Multiplied by the natural log of a text's window count and subtracted from its score.
_MULTIPLE_TESTING_FACTOR = 0.75

#: Each pass adds at most this many features, or the size of the active set if that is larger.
_FEATURE_BATCH_SIZE = 2_048
_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class _SparseTexts:
    """CSR matrix of square-root feature counts. Text ``t`` has the features ``columns[offsets[t]:offsets[t + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    log_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: np.ndarray) -> "_SparseTexts":
        word_indices, columns, word_offsets = _match_features(texts, features)
        return cls._counted(
            ragged.segment_ids(word_offsets)[word_indices],
            columns,
            np.diff(word_offsets),
        )

    @classmethod
    def of_windows(
        cls, texts: pa.Array, features: np.ndarray
    ) -> tuple["_SparseTexts", np.ndarray]:
        """Return a matrix with one row per window, and each text's row offsets. Every text has at least one window."""
        word_indices, columns, word_offsets = _match_features(texts, features)
        n_words = np.diff(word_offsets)
        text_ids = ragged.segment_ids(word_offsets)[word_indices]
        n_windows = np.maximum((n_words - 1) // WINDOW_STRIDE, 1)
        offsets = ragged.lengths_to_offsets(n_windows)
        window_ids = (
            offsets[text_ids]
            + (word_indices - word_offsets[text_ids]) // WINDOW_STRIDE
            - np.array([[0], [1]])
        )
        in_bounds = (offsets[text_ids] <= window_ids) & (
            window_ids < offsets[text_ids + 1]
        )
        lengths = np.repeat(np.minimum(n_words, 2 * WINDOW_STRIDE), n_windows)
        return (
            cls._counted(
                window_ids[in_bounds], np.tile(columns, (2, 1))[in_bounds], lengths
            ),
            offsets,
        )

    @classmethod
    def _counted(
        cls, rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray
    ) -> "_SparseTexts":
        entries, counts = np.unique(rows << 32 | columns, return_counts=True)
        offsets = np.searchsorted(entries >> 32, np.arange(len(n_words) + 1))
        return cls(offsets, entries & 0xFFFFFFFF, np.sqrt(counts), np.log1p(n_words))

    def scores(self, weights: np.ndarray, length_weight: float) -> np.ndarray:
        return (
            ragged.segment_sums(
                weights[self.columns] * self.values, self.offsets, float
            )
            + length_weight * self.log_lengths
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, thresholds between them, and one shared weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    length_weight: float

    def judge(
        self, texts: pa.Array, toxic_threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities (one row per text, one column per grade) and a mask of the toxic texts."""
        windows, offsets = _SparseTexts.of_windows(texts, self.features)
        max_scores = np.maximum.reduceat(
            windows.scores(self.weights, self.length_weight), offsets[:-1]
        )
        scores = max_scores - _MULTIPLE_TESTING_FACTOR * np.log(np.diff(offsets))
        probs = np.diff(
            sigmoid(self.thresholds - scores[:, None]), axis=1, prepend=0.0, append=1.0
        )
        return probs, (1 - probs[:, 0] >= toxic_threshold) & (
            np.diff(windows.offsets[offsets]) > 0
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_labelled: int = 20_000,
    l1_penalty: float = 0.3,
    max_labelled_bytes: int = 128 << 20,
) -> SeverityModel:
    """Fit a model on ``labels``, which assign an integer ``grade`` (higher is more severe) to some keys of ``docs``.

    Texts are deduplicated, and at most ``max_labelled`` are sampled by hash. If their total size exceeds
    ``max_labelled_bytes``, the longest are dropped until the rest fit; texts are never truncated.

    Feature selection depends only on ``l1_penalty``: Spark aggregates the loss gradient for every feature, those that
    would reduce the penalised loss are added to the active set, and this repeats until no such feature remains. Only
    the counts of active features are collected to the driver.

    Labels containing a null are ignored, and a key with several labels takes the most severe. With fewer than two
    grades there is nothing to learn, and the model flags no text.
    """
    labels_df = labels.select(
        F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")
    ).dropna()
    texts_df = docs.select(F.col(key).alias("key"), sanitize_utf8(text).alias("text"))
    with scratch_scope(docs.sparkSession):
        sample_df = materialize(
            _sample_distinct_texts(
                texts_df, labels_df, max_labelled, max_labelled_bytes
            )
        )
        features = np.empty(0, np.int64)
        matrix, digests, sample_grades = _collect_matrix(sample_df, features)
        grades, levels = np.unique(
            sample_grades if len(sample_grades) else [0], return_inverse=True
        )
        if len(grades) < 2:
            return SeverityModel(grades, np.empty(0), features, np.empty(0), 0.0)
        while True:
            weights, length_weight, thresholds = _fit_ordinal(
                matrix, levels, len(features), l1_penalty
            )
            residuals, hessians = _residuals_and_hessians(
                matrix.scores(weights, length_weight), levels, thresholds
            )
            candidates = _select_candidate_features(
                sample_df, digests, residuals, hessians, features, l1_penalty
            )
            if not len(candidates):
                break
            features = np.union1d(features, candidates)
            matrix, _, _ = _collect_matrix(sample_df, features)
    is_selected = weights > 1e-4
    return SeverityModel(
        grades, thresholds, features[is_selected], weights[is_selected], length_weight
    )


def with_severity(
    docs: DataFrame,
    model: SeverityModel,
    text: str = "text",
    toxic_threshold: float = 0.25,
) -> DataFrame:
    """Add ``expected_severity``, ``grade_probabilities`` (in the order of ``model.grades``), ``grade`` and ``toxic``.

    A text is toxic if it contains a weighted feature and its probability of exceeding the lowest grade is at least
    ``toxic_threshold``; the default treats a false negative as three times as costly as a false positive. A toxic
    text's ``grade`` is the most probable of the higher grades. Texts are scored in full regardless of length, and a
    null text is treated as empty, which is never toxic. Duplicate rows get the same result, and existing columns with
    the same names are overwritten.
    """

    def predict_batch(texts: pa.Array) -> list:
        probs, is_toxic = model.judge(texts, toxic_threshold)
        top_toxic_level = np.argmax(probs * (np.arange(len(model.grades)) > 0), axis=1)
        grade_probs = ragged.to_list_array(
            probs.ravel(), np.arange(len(texts) + 1) * len(model.grades)
        )
        return [
            probs @ model.grades,
            grade_probs,
            model.grades[top_toxic_level * is_toxic],
            is_toxic,
        ]

    schema = "expected_severity double, grade_probabilities array<double>, grade int, toxic boolean"
    return with_computed(docs, sanitize_utf8(text), predict_batch, schema)


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    text: str = "text",
    toxic_threshold: float = 0.25,
) -> DataFrame:
    """Drop the rows that :func:`with_severity` would flag as toxic, leaving the columns unchanged."""
    return where_computed(
        docs, sanitize_utf8(text), lambda texts: ~model.judge(texts, toxic_threshold)[1]
    )


def _sample_distinct_texts(
    texts_df: DataFrame, labels_df: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return a deduplicated sample with the columns ``digest``, ``grade`` and ``text``.

    Duplicate texts take the most common grade among their keys; ties go to the more severe grade.
    """
    digest = F.xxhash64("text")
    key_grades_df = labels_df.groupBy("key").agg(F.max("grade").alias("grade"))
    digests_df = texts_df.select(
        "key", digest.alias("digest"), F.octet_length("text").alias("n_bytes")
    )
    labelled_df = digests_df.distinct().join(key_grades_df, "key")
    votes_df = labelled_df.groupBy("digest", "n_bytes", "grade").agg(
        F.count("*").alias("votes"), F.min("key").alias("key")
    )
    deduped_df = votes_df.groupBy("digest", "n_bytes").agg(
        F.max(F.struct("votes", "grade", "key")).alias("winner")
    )
    within_budget = (
        F.sum("n_bytes").over(Window.orderBy("n_bytes", "digest")) <= max_bytes
    )
    sampled_df = (
        deduped_df.orderBy("digest").limit(max_texts).withColumn("fits", within_budget)
    )
    selected_df = materialize(
        sampled_df.filter("fits").select("digest", "winner.grade", "winner.key")
    )
    matched_df = texts_df.join(F.broadcast(selected_df), "key").filter(
        digest == F.col("digest")
    )
    return matched_df.groupBy("digest", "grade").agg(F.min("text").alias("text"))


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes (one column per word) and each text's word offsets."""
    words = Words(normalize_texts(texts), LETTERS_AND_DIGITS)
    return (
        np.stack([words.hashes(), *words.stem_hashes(STEM_BYTES)]).view(np.int64),
        words.offsets,
    )


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and feature index of every match against ``features``, and each text's word offsets."""
    hashes, offsets = _hash_features(texts)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[features & 0xFFFF] = True
    feature_types, word_indices = np.nonzero(prefilter[hashes & 0xFFFF])
    columns = (
        pc.index_in(pa.array(hashes[feature_types, word_indices]), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    return word_indices[columns >= 0], columns[columns >= 0], offsets


def _residuals_and_hessians(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the second derivative of each text's loss with respect to its score."""
    bounds = np.r_[-np.inf, thresholds, np.inf]
    prob_below = sigmoid(bounds[levels] - scores)
    prob_above = sigmoid(scores - bounds[levels + 1])
    return prob_below - prob_above, prob_below * (1 - prob_below) + prob_above * (
        1 - prob_above
    )


def _select_candidate_features(
    sample_df: DataFrame,
    digests: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    active_features: np.ndarray,
    l1_penalty: float,
) -> np.ndarray:
    """Return the features to add next. The result is empty only if no inactive feature would reduce the penalised loss.

    Candidates are ranked by estimated gain. To save passes, any remaining capacity is filled with features whose
    negative gradient exceeds half the penalty.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in pieces(batch["text"], _COUNT_BATCH_BYTES)
        ):
            hashes, offsets = _hash_features(chunk["text"])
            text_ids, encoded = (
                np.tile(ragged.segment_ids(offsets), len(hashes)),
                pa.array(hashes.ravel()).dictionary_encode(),
            )
            entries, counts = np.unique(
                text_ids << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            rows, columns = (
                np.searchsorted(digests, chunk["digest"].to_numpy())[entries >> 32],
                entries & 0xFFFFFFFF,
            )
            # Round to fixed point so that the sums are exact and the model does not depend on the partitioning.
            residual_sums, hessian_sums = (
                np.bincount(columns, np.rint(terms * 2**28), len(encoded.dictionary))
                / 2**28
                for terms in (
                    residuals[rows] * np.sqrt(counts),
                    hessians[rows] * counts,
                )
            )
            sums = pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "pull": residual_sums,
                    "curvature": hessian_sums,
                }
            )
            yield sums.filter(
                pc.invert(pc.is_in(encoded.dictionary, pa.array(active_features)))
            )

    partial_sums_df = map_batches(
        sample_df, compute_partial_sums, "feature long, pull double, curvature double"
    )
    totals_df = partial_sums_df.groupBy("feature").agg(
        F.sum("pull").alias("pull"), F.sum("curvature").alias("curvature")
    )
    gain_score = (F.col("pull") - l1_penalty) / F.sqrt(F.col("curvature") + 1)
    ranked_df = totals_df.filter(F.col("pull") > l1_penalty / 2).orderBy(
        gain_score.desc(), "feature"
    )
    top_rows = ranked_df.limit(max(_FEATURE_BATCH_SIZE, len(active_features))).collect()
    return np.array(
        (
            [row.feature for row in top_rows]
            if top_rows and top_rows[0].pull > l1_penalty
            else []
        ),
        np.int64,
    )


def _collect_matrix(
    sample_df: DataFrame, features: np.ndarray
) -> tuple[_SparseTexts, np.ndarray, np.ndarray]:
    """Collect the sample's feature matrix, digests and grades to the driver, all sorted by digest."""

    def featurize_batch(texts: pa.Array) -> list:
        matrix = _SparseTexts.of(texts, features)
        return [
            *(
                ragged.to_list_array(array, matrix.offsets)
                for array in (matrix.columns, matrix.values)
            ),
            matrix.log_lengths,
        ]

    features_df = with_computed(
        sample_df,
        "text",
        featurize_batch,
        "columns array<int>, values array<float>, log_length double",
    )
    table = features_df.drop("text").toArrow().sort_by("digest")
    offsets = ragged.lengths_to_offsets(
        pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    log_lengths, digests, grades = (
        table[name].to_numpy() for name in ("log_length", "digest", "grade")
    )
    return _SparseTexts(offsets, columns, values, log_lengths), digests, grades


def _fit_ordinal(
    matrix: _SparseTexts, levels: np.ndarray, n_features: int, l1_penalty: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the weights, length weight and thresholds that maximise the L1-penalised log-likelihood.

    The optimiser works on the square roots of the weights and the logarithms of the gaps between thresholds. This
    keeps the weights non-negative and the thresholds ordered, and makes the penalty smooth.
    """
    level_counts = np.bincount(levels)
    text_ids = ragged.segment_ids(matrix.offsets)
    mean_log_length = matrix.log_lengths.mean()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        sqrt_weights, (length_weight, first_threshold), log_gaps = np.split(
            params, [n_features, n_features + 2]
        )
        return (
            sqrt_weights,
            length_weight,
            np.cumsum(
                [first_threshold + length_weight * mean_log_length, *np.exp(log_gaps)]
            ),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, length_weight, thresholds = unpack(params)
        scores = matrix.scores(sqrt_weights**2, length_weight)
        bounds = np.r_[-np.inf, thresholds, np.inf]
        upper = bounds[levels + 1] - scores
        lower = bounds[levels] - scores
        # Avoid catastrophic cancellation: sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width.
        width = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))

        grad_upper = 1 - 1 / width - sigmoid(-upper)
        grad_lower = 1 / width - 1 + sigmoid(lower)
        grad_scores = -(grad_upper + grad_lower)
        grad_weights = np.bincount(
            matrix.columns, grad_scores[text_ids] * matrix.values, n_features
        )
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        gradient = np.r_[
            2 * sqrt_weights * (grad_weights + l1_penalty),
            grad_scores @ (matrix.log_lengths - mean_log_length) + 2 * length_weight,
            np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, np.diff(thresholds)],
        ]
        return (
            loss + l1_penalty * (sqrt_weights @ sqrt_weights) + length_weight**2,
            gradient,
        )

    cumulative_counts = np.cumsum(level_counts)[:-1]
    base_log_odds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
    initial_params = np.r_[
        np.full(n_features, 0.05), 0, base_log_odds[0], np.log(np.diff(base_log_odds))
    ]
    sqrt_weights, length_weight, thresholds = unpack(
        minimize(objective, initial_params, max_steps=1_000, tolerance=1e-7)
    )
    return sqrt_weights**2, float(length_weight), thresholds
