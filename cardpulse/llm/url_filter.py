"""URL filtering with explicit allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of host and path. Parsing, feature extraction and
scoring are Spark expressions, so classifying a table is a single projection with no shuffle and no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.expressions import (
    ascii_lower,
    nested_literal,
    let,
    null_to_empty,
    expand_struct,
)
from cardpulse.llm.optimize import minimize, sigmoid

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class UrlRule:
    """Rule matching a lower-case host and all its subdomains when the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = nested_literal(list(self.weights), "array<double>")

        def score_buckets(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        return 1 / (
            1
            + F.exp(
                -self.intercept
                - let(
                    _hash_ngram_features(host, path, len(self.weights)), score_buckets
                )
            )
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def label_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Return ``url`` and ``blocked`` for URLs that match a rule, to train a model that generalises the rules."""
    verdict = _longest_matching_rule(extract_host(url), extract_path(url), rules)[
        "verdict"
    ]
    return pages.select(
        F.col(url).alias("url"), (verdict == BLOCK).alias("blocked")
    ).dropna()


def fit(
    labelled_df: DataFrame,
    url: str = "url",
    blocked: str = "blocked",
    max_labelled: int = 10_000,
    n_buckets: int = 1 << 15,
    l2_penalty: float = 0.1,
) -> UrlModel:
    """Fit an L2-regularised model on at most ``max_labelled`` distinct labelled URLs, sampled by hash.

    Rows containing a null are ignored. With no labels, every URL gets a probability of 0.5 and is allowed.
    """
    examples_df = labelled_df.select(
        F.col(url).alias("url"), F.col(blocked).cast("boolean").alias("blocked")
    ).dropna()
    sample_df = (
        examples_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_labelled)
    )
    rows = sample_df.select(
        _hash_ngram_features(extract_host("url"), extract_path("url"), n_buckets).alias(
            "buckets"
        ),
        "blocked",
    ).collect()

    sizes = np.array([len(row.buckets) for row in rows], int)
    target = np.array([row.blocked for row in rows], float)
    row_ids = np.repeat(np.arange(len(rows)), sizes)
    buckets = np.fromiter(chain(*(row.buckets for row in rows)), int)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(row_ids, params[buckets], len(rows)) * scale + params[-1]
        errors = sigmoid(logits) - target
        gradient = np.r_[
            np.bincount(buckets, (errors * scale)[row_ids], n_buckets), errors.sum()
        ]
        loss = np.sum(np.logaddexp(0, logits) - target * logits)
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    *weights, intercept = (
        minimize(objective, np.zeros(n_buckets + 1), max_steps=100).round(5).tolist()
    )
    return UrlModel(weights, intercept)


def with_verdict(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    The matching rule with the longest host plus path takes precedence, and block rules win ties. ``rule`` identifies
    it, e.g. ``example.org/es/``. If no rule matches, ``rule`` is null and the URL is blocked when its probability
    exceeds 0.5. A null URL or one without ``://`` has an empty host and path, and URLs are never truncated. Duplicate
    rows get the same verdict, and existing columns with the same names are overwritten.
    """
    parsed_df = expand_struct(
        pages,
        F.struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
    )
    host, path = F.col("host"), F.col("path")
    with_rule_df = expand_struct(
        parsed_df, _longest_matching_rule(host, path, rules).dropFields("host", "path")
    )
    model_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    scored_df = with_rule_df.withColumn(
        "block_probability", model.block_probability(host, path)
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_records = [
        {"rule": rule.host + rule.path, **asdict(rule)} for rule in sorted_rules
    ]
    rules_array = nested_literal(
        rule_records,
        "array<struct<rule string, verdict string, host string, path string>>",
    )

    def find_first_match(url_parts: Column) -> Column:
        def matches(rule: Column) -> Column:
            return url_parts[0].endswith(
                F.concat(F.lit("."), rule["host"])
            ) & url_parts[1].startswith(rule["path"])

        return F.get(F.filter(rules_array, matches), 0)

    return let(F.array(F.concat(F.lit("."), host), path), find_first_match)


def _hash_ngram_features(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of the n-grams. Boundary markers let the model learn prefixes and suffixes."""

    def hash_ngrams(namespace: str, url_part: Column) -> Column:
        # A regex lookahead finds overlapping n-grams in one pass; each substring call would rescan from the start.
        def extract_ngrams(padded: Column) -> Column:
            return F.concat(
                *(
                    F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
                    for n in NGRAM_SIZES
                )
            )

        ngrams = let(F.concat(F.lit("^"), url_part, F.lit("$")), extract_ngrams)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(n_buckets)),
        )

    return F.array_distinct(
        F.concat(hash_ngrams("host", host), hash_ngrams("path", path))
    )
