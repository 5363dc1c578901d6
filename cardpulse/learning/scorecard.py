"""Logistic regression scorecards that use a human-readable coefficient table for storage and prediction."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import total
from cardpulse.operators.skew import broadcast_if_small, lookup_join
from cardpulse.sources.scratch import create_small_dataframe

INTERCEPT = "intercept"
EFFECTS_SCHEMA = "input string, level string, log_odds double, odds_ratio double"

# Ridge penalty, expressed as the precision of a prior on each coefficient. It shrinks the coefficients of rare levels.
_PRIOR_PRECISION = 4.0
_AUC_BINS = 10_000

# Every categorical level's name and coefficient is held on the driver, so fitting raises an error above these limits.
MAX_LEVELS = 1_000_000
MAX_LEVEL_BYTES = 100_000_000


def fit(
    train_df: DataFrame, outcome: str, numbers: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Fit a 0/1 ``outcome`` and return a coefficient per numeric feature (``numbers``) and categorical level (``labels``).

    Numeric features should be roughly unit scale; nulls are treated as 0. ``train_df`` is scanned several times.
    """
    n_rows, n_positives = train_df.agg(
        F.count("*"), F.count_if(F.col(outcome) == 1)
    ).first()
    if 0 < n_positives < n_rows:
        coefficients = _fit_logistic_regression(
            train_df, outcome, numbers, labels, n_rows
        )
    else:
        base_log_odds = math.log((n_positives + 0.5) / (n_rows - n_positives + 0.5))
        coefficients = [
            (INTERCEPT, None, base_log_odds),
            *[(name, None, 0.0) for name in numbers],
        ]
    # Round away floating-point noise from the summation order so that a rerun stores the same model.
    model_rows = [
        (name, level, round(value, 8), round(math.exp(value), 4))
        for name, level, value in coefficients
    ]
    return create_small_dataframe(train_df.sparkSession, model_rows, EFFECTS_SCHEMA)


def _fit_logistic_regression(
    train_df: DataFrame,
    outcome: str,
    numbers: Sequence[str],
    labels: Sequence[str],
    rows: int,
) -> list:
    tokens = F.array_compact(
        F.array(*[F.concat(F.lit(f"{name}="), name) for name in labels])
    )
    features = train_df.select(
        outcome,
        *[_number(name).alias(name) for name in numbers],
        tokens.alias("tokens"),
    )
    distinct_tokens = features.selectExpr("explode(tokens) AS token").distinct()
    n_levels, n_bytes = distinct_tokens.selectExpr(
        "count(*)", "coalesce(sum(octet_length(token)), 0)"
    ).first()
    if n_levels > MAX_LEVELS or n_bytes > MAX_LEVEL_BYTES:
        raise ValueError(
            f"{', '.join(labels)} have {n_levels} levels in {n_bytes} bytes; group them into fewer"
        )
    levels = sorted(token for (token,) in distinct_tokens.collect())

    input_cols = list(numbers)
    if levels:
        features = CountVectorizerModel.from_vocabulary(
            levels, "tokens", "levels"
        ).transform(features)
        input_cols.append("levels")
    vectors = (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(features)
        .select("features", outcome)
    )
    estimator = LogisticRegression(
        labelCol=outcome,
        regParam=_PRIOR_PRECISION / rows,
        standardization=False,
        maxIter=200,
    )
    model = estimator.fit(vectors)
    names = [
        (INTERCEPT, None),
        *[(name, None) for name in numbers],
        *[level.split("=", 1) for level in levels],
    ]
    return [
        (*name, float(value))
        for name, value in zip(
            names, [model.intercept, *model.coefficients], strict=True
        )
    ]


def _number(name: str) -> Column:
    return F.expr(f"coalesce(double({name}), 0D)")


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``probability`` column using the model's coefficient table. Nulls and unseen levels contribute 0 log-odds."""
    numeric_coefficients = sorted(
        model.filter("level IS NULL").select("input", "log_odds").collect()
    )
    terms = [
        F.lit(log_odds) if name == INTERCEPT else _number(name) * log_odds
        for name, log_odds in numeric_coefficients
    ]
    level_coefficients = broadcast_if_small(model.filter("level IS NOT NULL"))
    scored = rows
    for (name,) in sorted(
        model.filter("level IS NOT NULL").select("input").distinct().collect()
    ):
        lookup_df = level_coefficients.filter(F.col("input") == name).selectExpr(
            f"level AS {name}", f"log_odds AS {name}_effect"
        )
        scored = lookup_join(scored, lookup_df, [name])
        terms.append(_number(f"{name}_effect"))
    return scored.select(
        *rows.columns, (1 / (1 + F.exp(-total(terms)))).alias("probability")
    )


def evaluate_predictions(predictions: DataFrame, outcome: str) -> dict:
    """Compute the row count, observed and predicted rates, Brier score and ROC AUC of holdout predictions."""
    bins = sorted(
        predictions.groupBy(F.floor(F.col("probability") * _AUC_BINS))
        .agg(
            F.count("*").alias("size"),
            F.sum(outcome).alias("positives"),
            F.sum("probability").alias("expected"),
            F.expr(f"sum(pow(probability - {outcome}, 2)) AS error"),
        )
        .collect()
    )
    n_positives = n_negatives = concordant_pairs = 0
    for row in bins:
        concordant_pairs += row.positives * (
            n_negatives + (row.size - row.positives) / 2
        )
        n_positives = n_positives + row.positives
        n_negatives = n_negatives + row.size - row.positives
    n_rows = n_positives + n_negatives
    return {
        "rows": n_rows,
        "observed_rate": n_positives / n_rows if n_rows else None,
        "mean_probability": (
            sum(row.expected for row in bins) / n_rows if n_rows else None
        ),
        "brier_score": sum(row.error for row in bins) / n_rows if n_rows else None,
        "auc": (
            concordant_pairs / (n_positives * n_negatives)
            if n_positives and n_negatives
            else None
        ),
    }
