"""Detect license notices with an exact set-similarity join of text blocks and templates, in Spark expressions.

Texts are tokenised into word unigrams and bigrams. Unigrams alone would lose word order: the German word "mit"
anywhere near an Apache notice would produce a false match for "under the MIT License".

A block matches a template if it contains at least a ``containment`` fraction of the template's distinct tokens. With
tokens sorted by ascending corpus frequency, the prefixes of both sets must share a token (prefix filter), the block
must have enough tokens (length filter), and enough tokens must follow the shared one (positional filter). These
filters have no false negatives (Xiao et al. 2008), and the remaining candidates are verified by exact overlap.

The texts are read once. All later steps only use the tokens that also occur in a template.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.expressions import ascii_lower, nested_literal, let, null_to_empty
from cardpulse.llm.license_texts import PHRASES, TEMPLATES
from cardpulse.sources.scratch import materialize

#: A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

#: Limits the size of the broadcast templates and prefix index, each of which has at most two tokens per word.
MAX_TEMPLATE_WORDS = 100_000


def find_template_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all block-template matches as ``key``, ``first_word``, ``template``, ``label`` and ``containment``.

    ``templates`` holds (label, text) pairs, and ``template`` is an index into it. Blocks are sliding windows with a
    stride of w words, where w is the longest template's length. Each has the tokens that start in the next 2w words,
    so every notice fits in some block regardless of line wrapping. Edge cases are handled as in :func:`scan_licenses`.
    """
    return _match_blocks(
        _extract_scan_features(docs, {}, templates, key, text), templates, containment
    ).withColumnRenamed("key", key)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.9,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan ``docs`` for license notices and return one row per input row, with its ``key`` and:

    - ``n_words``, and ``phrase_places``: the zero-based ``word`` position and ``label`` of each exact phrase match.
    - ``labels``: the distinct, sorted labels of the matching phrases and templates.
    - ``score``: 1 if a phrase matches, otherwise the highest containment of a matching template, or 0 if none match.

    Texts are never truncated, and null texts are treated as empty. Tied templates all contribute their labels.
    Rows with duplicate or null keys are scored independently on their own text. Other columns are ignored.
    """
    join_key = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("version"))
    keyed_df = docs.select(join_key.alias("key"), F.col(text).alias("text"))
    features_df = _extract_scan_features(keyed_df, phrases, templates, "key", "text")
    matches = _match_blocks(features_df, templates, containment).groupBy("key")
    matches = matches.agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("best")
    )
    labels = F.array_union(
        F.col("phrase_places.label"), F.coalesce("matched", F.array())
    )
    return features_df.join(matches, "key", "left").select(
        F.col("key.id").alias(key),
        "n_words",
        "phrase_places",
        F.sort_array(labels).alias("labels"),
        F.when(F.size("phrase_places") > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())


def _unigrams_and_bigrams(text: str) -> set[str]:
    words = _split_words(text)
    return {*words, *map(" ".join, pairwise(words))}


def _extract_scan_features(
    docs: DataFrame,
    phrases: Mapping[str, str],
    templates: Sequence[tuple[str, str]],
    key: str,
    text: str,
) -> DataFrame:
    """Extract ``n_words``, ``phrase_places`` and the template tokens of all ``blocks`` in one pass over the texts."""
    template_words = [_split_words(template) for _, template in templates]
    if not all(template_words) or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
        )
    vocabulary = sorted({word for words in template_words for word in words})
    stride = _block_stride(templates)
    template_tokens = sorted(
        set().union(*(_unigrams_and_bigrams(template) for _, template in templates))
    )
    lowercase_df = docs.select(
        F.col(key).alias("key"), ascii_lower(null_to_empty(text)).alias("text")
    )
    words_df = lowercase_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )

    def extract_half_block(start: Column) -> Column:
        def build_ngrams(word: Column, i: Column) -> Column:
            return F.when(
                word.isin(vocabulary),
                F.array(word, F.concat(word, F.lit(" "), F.get("words", start + i))),
            )

        ngrams = F.flatten(
            F.array_compact(F.transform(F.slice("words", start, stride), build_ngrams))
        )
        return F.filter(ngrams, lambda token: token.isin(template_tokens))

    def merge_adjacent_halves(halves: Column) -> Column:
        return F.transform(
            halves,
            lambda half, i: F.array_union(half, F.coalesce(F.get(halves, i + 1), half)),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(stride))
    empty_array = nested_literal([], "array<struct<word long, label string>>")
    positions = F.concat(
        empty_array,
        *(
            _find_phrase_positions(phrase, label).otherwise(empty_array)
            for phrase, label in phrases.items()
        ),
    )
    return materialize(
        words_df.select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.sort_array(positions).alias("phrase_places"),
            let(F.transform(starts, extract_half_block), merge_adjacent_halves).alias(
                "blocks"
            ),
        )
    )


def _block_stride(templates: Sequence[tuple[str, str]]) -> int:
    return max((len(_split_words(template)) for _, template in templates), default=1)


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return the start positions of a phrase. Only texts containing its longest word are searched word by word."""
    phrase_words = _split_words(phrase)

    def match_at(word: Column, position: Column) -> Column:
        is_match = word == phrase_words[0]
        for offset, next_word in enumerate(phrase_words[1:], 1):
            is_match &= F.get("words", position + offset) == next_word
        return F.when(
            is_match,
            F.struct(position.cast("long").alias("word"), F.lit(label).alias("label")),
        )

    return F.when(
        F.array_contains("words", max(phrase_words, key=len)),
        F.array_compact(F.transform("words", match_at)),
    )


def _match_blocks(
    features_df: DataFrame, templates: Sequence[tuple[str, str]], containment: float
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    blocks_df = features_df.select(
        "key", F.posexplode("blocks").alias("block", "tokens")
    )
    token_counts = dict(
        blocks_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_sets = [_unigrams_and_bigrams(template) for _, template in templates]

    def sort_by_frequency(tokens: set[str]) -> list[str]:
        return sorted(tokens, key=lambda token: (token_counts.get(token, 0), token))

    def broadcast_rows(rows: list[dict], schema: str) -> DataFrame:
        return F.broadcast(
            features_df.sparkSession.range(1).select(
                F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
            )
        )

    prefix_index, template_rows = [], []
    for template_id, ((label, _), tokens) in enumerate(
        zip(templates, map(sort_by_frequency, token_sets), strict=True)
    ):
        min_overlap = math.ceil(Fraction(str(containment)) * len(tokens))
        template_rows.append(dict(template=template_id, label=label, wanted=tokens))
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            prefix_index.append(
                dict(
                    token=token,
                    at=position,
                    template=template_id,
                    n_wanted=len(tokens),
                    needed=min_overlap,
                )
            )
    prefixes_df = broadcast_rows(
        prefix_index, "token string, at int, template int, n_wanted int, needed int"
    )
    templates_df = broadcast_rows(
        template_rows, "template int, label string, wanted array<string>"
    )
    min_block_size = min((entry["needed"] for entry in prefix_index), default=1)
    prefix_tokens = sorted({entry["token"] for entry in prefix_index})

    block_size = F.size("tokens")
    min_overlap = F.col("needed")
    block_prefix = F.slice(
        "tokens", 1, F.greatest(block_size - min_block_size + 1, F.lit(0))
    )
    probes_df = (
        blocks_df.filter(
            (block_size >= min_block_size)
            & F.exists("tokens", lambda token: token.isin(prefix_tokens))
        )
        .withColumn(
            "tokens",
            F.array_intersect(
                nested_literal(
                    sort_by_frequency(set().union(*token_sets)), "array<string>"
                ),
                "tokens",
            ),
        )
        .select("*", F.posexplode(block_prefix).alias("position", "token"))
    )
    length_filter = block_size >= min_overlap
    positional_filter = (
        F.least(block_size - F.col("position"), F.col("n_wanted") - F.col("at"))
        >= min_overlap
    )
    is_first_shared_token = ~F.arrays_overlap(
        F.slice("wanted", 1, F.col("at")), "tokens"
    )
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    candidates_df = probes_df.join(prefixes_df, "token").filter(
        length_filter & positional_filter
    )
    return (
        candidates_df.join(templates_df, "template")
        .filter(is_first_shared_token & (overlap >= min_overlap))
        .select(
            "key",
            (F.col("block").cast("long") * _block_stride(templates)).alias(
                "first_word"
            ),
            "template",
            "label",
            (overlap / F.col("n_wanted")).alias("containment"),
        )
    )
