"""Exact ranks and quantile groups over all customers, without sorting them in a single task."""

import itertools
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.numbers import MONEY
from cardpulse.operators.skew import broadcast_if_small, lookup_join
from cardpulse.sources.scratch import materialize, create_small_dataframe

# Number of equal steps in a quantile sketch. Each quantile is accurate to a tenth of a step.
_SKETCH_STEPS = 1000

# Approximate maximum number of customers sorted in one task.
BRACKET_ROWS = 100_000


class Cut(NamedTuple):
    """A group's inclusive upper bound. Without a ``customer_id``, the group includes all customers with this value."""

    value: Decimal
    customer_id: int | None = None


Cuts = Mapping[str, Mapping[date, Sequence[Cut]]]
GroupEnds = Callable[[int, int], list[int]]


def quantile_ends(size: int, groups: int) -> list[int]:
    """Return group end positions at evenly spaced quantiles: seven rows get groups 1, 1, 2, 3, 4, 5, 5."""
    return [1 + group * (size - 1) // groups for group in range(1, groups)]


def equal_ends(size: int, groups: int) -> list[int]:
    """Return NTILE-style group end positions, with extra rows in earlier groups: seven rows get 1, 1, 2, 2, 3, 4, 5."""
    return [
        group * (size // groups) + min(group, size % groups)
        for group in range(1, groups)
    ]


class _Bracket(NamedTuple):
    """A search range of about ``size`` customers containing ``position``. Bounds are (value, id), or None if unbounded."""

    score_date: date
    measure: str
    cut: int
    position: int
    size: float
    low: tuple | None = None
    high: tuple | None = None


_BOUND_TYPE = f"struct<value {MONEY}, customer_id bigint>"
_BRACKET_SCHEMA = (
    f"bracket int, score_date date, measure string, size double, low {_BOUND_TYPE}, high {_BOUND_TYPE},"
    " cuts array<struct<cut int, position bigint>>"
)


def compute_exact_cuts(
    rows: DataFrame, measures: Sequence[str], groups: int, group_ends: GroupEnds
) -> Cuts:
    """Compute exact group boundaries per measure and score date, in ascending order with ties broken by customer id.

    Each pass counts the customers below a cut's bracket and sorts a bounded sample of those inside, narrowing the
    bracket about 50x, until the sample is the whole bracket. Bounds are exact (value, id) pairs, so ties do not slow
    convergence. ``rows`` is never fully shuffled but is read several times, so pass a materialized DataFrame.
    """
    values = _unpivot_measures(rows, measures).selectExpr(
        "score_date", "measure", "struct(value, customer_id) AS customer"
    )
    initial_brackets = {
        (score_date, measure, cut): _Bracket(score_date, measure, cut, position, size)
        for score_date, size in rows.groupBy("score_date").count().collect()
        for measure in measures
        for cut, position in enumerate(group_ends(size, groups))
    }
    pending = dict(initial_brackets)
    resolved = {}
    seeds = itertools.count()
    while pending:
        narrowed = _narrow(values, list(pending.values()), next(seeds))
        for key, bracket in list(pending.items()):
            if key not in narrowed:
                if bracket is initial_brackets[key]:
                    raise RuntimeError(
                        "the rows changed between the passes of a ranking"
                    )
                # The previous sample's bounds missed the target (about a one in a billion chance), so restart this cut.
                pending[key] = initial_brackets[key]
            elif narrowed[key].is_exact:
                resolved[pending.pop(key)[:3]] = Cut(*narrowed[key].low)
            else:
                pending[key] = bracket._replace(
                    **{name: narrowed[key][name] for name in ("size", "low", "high")}
                )
    cuts = defaultdict(lambda: defaultdict(list))
    for (score_date, measure, _), cut in sorted(resolved.items()):
        cuts[measure][score_date].append(cut)
    return cuts


def _narrow(values: DataFrame, brackets: Sequence[_Bracket], seed: int) -> dict:
    """Run one pass and return new bounds, with a six-sigma margin per side, for each bracket containing its position."""
    cuts_by_range = defaultdict(list)
    for score_date, measure, cut, position, *extent in brackets:
        cuts_by_range[score_date, measure, *extent].append((cut, position))
    # Safe to broadcast: there are at most dates x measures x cuts brackets, regardless of the customer count.
    records = [
        (bracket_id, *bounds, cuts)
        for bracket_id, (bounds, cuts) in enumerate(cuts_by_range.items())
    ]
    brackets_df = F.broadcast(
        create_small_dataframe(values.sparkSession, records, _BRACKET_SCHEMA)
    )
    bracket_window = Window.partitionBy("bracket")
    is_below = "coalesce(customer < low, false)"
    is_sampled = f"pmod(xxhash64({seed}, customer.customer_id), {2**32}) / {2**32} * size < {BRACKET_ROWS}"
    ranked = (
        values.join(brackets_df, ["score_date", "measure"])
        .filter("high IS NULL OR customer <= high")
        .groupBy(
            "bracket",
            F.expr(f"if({is_sampled} AND NOT {is_below}, customer, NULL) AS drawn"),
        )
        .agg(
            F.expr(f"count_if({is_below}) AS below"),
            F.expr(f"count_if(NOT {is_below}) AS inside"),
        )
        .select(
            "bracket",
            "drawn",
            F.sum("below").over(bracket_window).alias("below"),
            F.sum("inside").over(bracket_window).alias("inside"),
            F.count("drawn").over(bracket_window).alias("sorted"),
            F.row_number()
            .over(bracket_window.orderBy(F.asc_nulls_last("drawn")))
            .alias("rank"),
        )
        .join(
            brackets_df.select("bracket", "score_date", "measure", F.inline("cuts")),
            "bracket",
        )
        .withColumn("wanted", F.expr("position - below"))
        .filter("wanted BETWEEN 1 AND inside")
    )
    expected_rank = "(sorted / inside * wanted)"
    margin = "if(sorted = inside, 0, 3 * sqrt(sorted) + 1)"
    low_rank = f"floor({expected_rank} - {margin})"
    high_rank = f"ceil({expected_rank} + {margin})"
    boundary_rows = ranked.filter(f"rank IN (1, {low_rank}, {high_rank})")
    bounds = boundary_rows.groupBy(
        "score_date", "measure", "cut", "inside", "sorted"
    ).agg(
        F.expr("sorted = inside AS is_exact"),
        F.expr(
            f"inside * least((2 * {margin} + 2) / greatest(sorted, 1), 0.5) AS size"
        ),
        F.expr(f"max(if(rank = {low_rank}, drawn, NULL)) AS low"),
        F.expr(f"max(if(rank = {high_rank}, drawn, NULL)) AS high"),
    )
    return {row[:3]: row for row in bounds.collect()}


def compute_approximate_cuts(
    rows: DataFrame, measures: Sequence[str], groups: int, group_ends: GroupEnds
) -> Cuts:
    """Estimate group boundaries in one pass, with a rank error of about 0.1% relative to :func:`compute_exact_cuts`."""
    cuts = defaultdict(dict)
    for score_date, measure, size, quantiles in _sketch_quantiles(
        _unpivot_measures(rows, measures)
    ):
        indices = [
            round((position - 0.5) / size * _SKETCH_STEPS)
            for position in group_ends(size, groups)
        ]
        cuts[measure][score_date] = [Cut(quantiles[index]) for index in indices]
    return cuts


def assign_group(measure: str, cuts: Cuts) -> Column:
    """Return the 1-based group of a row's ``measure``, using the cuts for its ``score_date``."""

    def exceeds_cut(cut: Cut) -> str:
        if cut.customer_id is None:
            return f"int({measure} > {cut.value}BD)"
        return f"int(if(customer_id > {cut.customer_id}L, {measure} >= {cut.value}BD, {measure} > {cut.value}BD))"

    by_date = cuts.get(measure, {})
    cases = [
        f"WHEN DATE '{day}' THEN 1 + {' + '.join(map(exceeds_cut, day_cuts))}"
        for day, day_cuts in by_date.items()
    ]
    return F.expr(f"CASE score_date {' '.join(cases)} END" if cases else "int(NULL)")


def _unpivot_measures(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    values = [F.col(measure).cast(MONEY).alias(measure) for measure in measures]
    return rows.unpivot(["score_date", "customer_id"], values, "measure", "value")


def _sketch_quantiles(values: DataFrame) -> list:
    """Collect the row count and evenly spaced approximate quantiles for each score date and measure."""
    fractions = ",".join(str(step / _SKETCH_STEPS) for step in range(_SKETCH_STEPS + 1))
    quantiles = F.approx_percentile(
        "value",
        F.split(F.lit(fractions), ",").cast("array<double>"),
        10 * _SKETCH_STEPS,
    )
    return (
        values.groupBy("score_date", "measure")
        .agg(F.count("*"), quantiles.alias("quantiles"))
        .collect()
    )


def with_position(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based row number within each of a few large groups. ``order`` must be a total ordering.

    Rows are range-partitioned and sorted in parallel, then each row's local position is offset by the row counts of
    the preceding partitions. Range boundaries are sampled, so the sorted rows are materialized before use.
    """
    ordered = materialize(
        rows.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "row_id": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*groups).orderBy("range_no")
    )
    offsets = (
        ordered.groupBy(*groups, "range_no")
        .agg(F.count("*").alias("size"), F.max("row_id").alias("last_row_id"))
        .select(
            *groups,
            "range_no",
            (cumulative_count - F.col("last_row_id")).alias("shift"),
        )
    )
    joined = lookup_join(ordered, broadcast_if_small(offsets), [*groups, "range_no"])
    return joined.selectExpr(*rows.columns, "row_id + shift AS position")
