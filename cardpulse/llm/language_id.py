"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Each language assigns a probability to every subword piece in the vocabulary. A text's likelihood is marginalised
over all segmentations, so no language is tied to a segmentation that favours another. Pieces never cross word
boundaries, so training can run on word counts and scoring only evaluates each distinct word once per batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import ragged
from cardpulse.llm.batches import (
    group_batches_by_size,
    map_batches,
    pieces,
    sanitize_utf8,
    with_computed,
)
from cardpulse.llm.lattice import Lattice, PieceTrie
from cardpulse.llm.words import LETTERS, Words, normalize_texts
from cardpulse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

#: Limits the size of the broadcast model: a 50k vocabulary takes 0.4 MB per language.
MAX_LANGUAGES = 500

#: Size of the text batches within which words are deduplicated.
_SHARED_WORDS_BYTES = 32 << 20
_LATTICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the sorted ``languages``, each with a log prior and a row of piece log-probabilities."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words, word_indices, offsets = _extract_distinct_words(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), 8):
            log_probs = self.log_probabilities[start : start + 8]
            scores = [
                Lattice(words[chunk], self.trie).log_likelihoods(log_probs)
                for chunk in pieces(words, _LATTICE_BYTES)
            ]
            for column, word_scores in enumerate(
                np.concatenate([np.empty((0, len(log_probs))), *scores]).T.copy(), start
            ):
                totals[:, column] = ragged.segment_sums(
                    word_scores[word_indices], offsets, float
                )
        return totals


def fit(
    docs: DataFrame,
    vocabulary: Iterable[bytes],
    language: str = "lang",
    text: str = "text",
    rounds: int = 3,
    smoothing: float = 1e-3,
) -> LanguageModel:
    """Estimate piece probabilities from all of ``docs`` with ``rounds`` iterations of expectation-maximisation (EM).

    The vocabulary must contain every single-byte piece. Each language is mixed with a uniform distribution of weight
    ``smoothing``, so no text has zero probability. Rows with a null language are ignored; duplicate rows all count.
    """
    spark = docs.sparkSession
    trie = PieceTrie(list(vocabulary))
    labelled_df = docs.select(
        F.col(language).cast("string").alias("language"),
        sanitize_utf8(text).alias("text"),
    ).dropna()
    doc_counts = dict(
        labelled_df.groupBy("language")
        .count()
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    probabilities = np.full((len(languages), trie.n_pieces), 1 / trie.n_pieces)
    with scratch_scope(spark):
        word_counts_df = materialize(_count_words(labelled_df, languages))
        broadcast_trie = spark.sparkContext.broadcast(trie)
        for _ in range(rounds):
            counts = _expected_counts(
                word_counts_df, broadcast_trie, np.log(probabilities)
            )
            frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-300)
            probabilities = (1 - smoothing) * frequencies + smoothing / trie.n_pieces
    priors = np.array(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )
    return LanguageModel(trie, languages, np.log(priors), np.log(probabilities))


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the whole text, and ``score``, its posterior probability.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    are broken by language sort order. Duplicate rows get the same result, and existing columns with the same names
    are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list:
        local_model = broadcast_model.value
        if not local_model.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        log_joint = local_model.log_likelihoods(texts) + local_model.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pa.array(local_model.languages).take(log_joint.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]

    return with_computed(
        docs,
        sanitize_utf8(text),
        predict_batch,
        "lang_pred string, score double",
        _SHARED_WORDS_BYTES,
    )


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (lowercased, space-prefixed), each occurrence's word index, and per-text offsets."""
    word_chunks, counts = [], []
    for chunk in pieces(texts):
        words = Words(normalize_texts(texts[chunk]), LETTERS)
        word_chunks.append(words.strings().cast(pa.string()))
        counts.append(words.counts)
    encoded = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
    prefixed_words = pc.binary_join_element_wise("", encoded.dictionary, " ")
    return (
        prefixed_words,
        encoded.indices.to_numpy(),
        ragged.lengths_to_offsets(np.concatenate(counts)),
    )


def _count_words(labelled_df: DataFrame, languages: list[str]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches, group_batches_by_size(batches, _SHARED_WORDS_BYTES)
        ):
            for lang in batch["language"].unique().to_pylist():
                words, word_indices, _ = _extract_distinct_words(
                    batch["text"].filter(pc.equal(batch["language"], lang))
                )
                language_ids = np.full(len(words), languages.index(lang))
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": words,
                        "n": np.bincount(word_indices),
                    }
                )

    partial_counts_df = map_batches(
        labelled_df, count_partition, "language long, word string, n long"
    )
    return partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _expected_counts(
    word_counts_df: DataFrame, broadcast_trie: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one value per language and piece to the driver."""
    broadcast_log_probs = word_counts_df.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(broadcast_log_probs.value)
        for chunk in (
            batch[span]
            for batch in batches
            for span in pieces(batch["word"], _LATTICE_BYTES)
        ):
            lattice = Lattice(chunk["word"], broadcast_trie.value)
            counts += lattice.expected_counts(
                broadcast_log_probs.value,
                chunk["language"].to_numpy(),
                chunk["n"].to_numpy(),
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"entry": flat_indices, "n": counts.ravel()[flat_indices]}
        )

    totals = (
        map_batches(word_counts_df, accumulate_counts, "entry long, n double")
        .groupBy("entry")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_log_probs.unpersist()
    counts = np.zeros_like(log_probabilities)
    counts.ravel()[totals["entry"].to_numpy()] = totals["n"].to_numpy()
    return counts
