"""An exponential moving average that is bit-identical to a sequential fold in time order, for any history length.

Floating-point arithmetic is not associative, so partial averages cannot simply be merged. However, each update is
monotonic and brings any two averages closer together. After the first few dozen steps of a chunk, the average is thus
one of a few adjacent doubles, regardless of its initial value. The rest of the chunk is folded from each candidate and
replaced by a lookup table of the results. That table acts as a single step, so merged chunks compact in the same way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Events are first chunked by hour, then merged into chunks of this many hours.
_HOURS_PER_CHUNK = 256


@dataclass(frozen=True)
class ExponentialMovingAverage:
    """An EMA with initial value 0 and smoothing factor ``smoothing``. Each event's value must be one of ``values``."""

    smoothing: float
    values: Sequence[float]

    def of_array(self, values: str) -> str:
        """Return a SQL expression for the EMA of a time-ordered array of values."""
        return f"aggregate({values}, 0D, (average, value) -> {self._moved('value')})"

    def in_chunks(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the ``events`` count and the ``average`` per key from rows with ``time`` and ``value`` columns.

        Ties on time are ordered by ascending value. Each key's events are distributed across tasks by hour, and no row
        holds more than one hour's distinct timestamps or a few dozen steps per sub-chunk. A chunk whose average stays
        near 0 has too many candidate doubles to enumerate and is passed through uncompacted.
        """
        runs = events.groupBy(*keys, "time", "value").agg(F.count("*").alias("events"))
        chunks = runs.selectExpr(
            *keys,
            "24 * unix_date(date(time)) + hour(time) AS hour",
            "struct(time, value) AS place",
            "events",
            "array(struct(value, events, cast(NULL AS array<struct<start double, end double>>) AS ends)) AS steps",
        )
        for bucket_expr in ("hour", f"hour div {_HOURS_PER_CHUNK}"):
            chunks = self._shrunk(
                _joined(chunks.withColumn("hour", F.expr(bucket_expr)), [*keys, "hour"])
            )
        return _joined(chunks, keys).selectExpr(
            *keys, "events", f"{self._through('steps', '0D')} AS average"
        )

    def _moved(self, value: str) -> str:
        return f"{self.smoothing}D * {value} + {1 - self.smoothing}D * average"

    def _steps_to_fade(self, bits: int) -> int:
        """Return the number of events after which the gap between two averages has decayed by a factor of ``2**bits``."""
        return math.ceil(bits * math.log(2) / self.smoothing) if self.smoothing else 1

    def _through(self, steps: str, start: str) -> str:
        # Cap the run length: further identical events have no effect, even when decaying to the smallest double.
        run_length = f"least(step.events, {self._steps_to_fade(1_150)})"
        run_expr = f"aggregate(sequence(1, {run_length}), before, (average, event) -> {self._moved('step.value')})"
        lookup_expr = (
            "element_at(step.ends.end, int(array_position(step.ends.start, before)))"
        )
        return f"aggregate({steps}, {start}, (before, step) -> if(step.ends IS NULL, {run_expr}, {lookup_expr}))"

    def _shrunk(self, chunks: DataFrame) -> DataFrame:
        n_warmup = self._steps_to_fade(62)
        warmup = f"slice(steps, 1, {n_warmup})"
        rest = f"slice(steps, {n_warmup + 1}, size(steps))"
        bounds = {"low": min(0, *self.values) - 1, "high": max(0, *self.values) + 1}
        bounded = chunks.withColumns(
            {
                name: F.expr(self._through(warmup, f"{bound}D"))
                for name, bound in bounds.items()
            }
        )

        # Grid points at most half a ULP apart cover every double between the bounds.
        n_intervals = 2 ** self._steps_to_fade(16).bit_length()
        spacing = f"(high - low) / {n_intervals}"
        can_compact = f"size(steps) > {n_warmup + 1} AND {spacing} <= least(abs(low), abs(high)) * {2**-54}D"
        starts = f"array_distinct(transform(sequence(0, {n_intervals}), point -> low + {spacing} * point))"
        ends = f"transform({starts}, start -> struct(start AS start, {self._through(rest, 'start')} AS end))"
        lookup_step = (
            f"struct(double(NULL) AS value, bigint(NULL) AS events, {ends} AS ends)"
        )
        return bounded.withColumn(
            "steps",
            F.expr(f"if({can_compact}, concat({warmup}, array({lookup_step})), steps)"),
        )


def _joined(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_chunks = "sort_array(collect_list(struct(place, steps)))"
    agg_exprs = [
        "min(place) AS place",
        "sum(events) AS events",
        f"flatten({sorted_chunks}.steps) AS steps",
    ]
    return chunks.groupBy(*keys).agg(*map(F.expr, agg_exprs))
