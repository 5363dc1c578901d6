"""Exact sums, ratios and rounding.

Scores often fall exactly on thresholds or rounding ties (65 x 0.5 x 1.3 is exactly 42.25), so the
last digit can change offer eligibility. Arguments typed ``str`` are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def money_sum(condition: str = "true", amount: str = "amount") -> Column:
    """Sum a ``decimal(12,2)`` amount exactly over a group's rows matching ``condition``; 0 if none match.

    A decimal sum at this precision uses BigDecimal for every row, and a single bigint sum of cents
    can overflow on a pooled account. Summing the high and low digits as separate bigints avoids both.
    """
    cents = f"coalesce(bigint(rint(double({amount}) * 100)), 0)"
    high_sum = f"cast(sum(if({condition}, {cents} div 1000000, 0)) AS decimal(19,0))"
    low_sum = f"cast(sum(if({condition}, {cents} % 1000000, 0)) AS decimal(19,0))"
    return F.expr(f"cast({high_sum} * 10000 + {low_sum} * 0.01 AS {MONEY})")


def round_half_even(value: str, places: int) -> Column:
    """Round a double's exact binary value, ties to even: 2.675 gives 2.67 and 0.125 gives 0.12.

    ``round`` and ``bround`` use the shortest decimal representation instead, and treat 2.675 as a tie.
    Scaling can also produce a false tie, which is resolved by the sign of the scaling error. That error
    is recovered exactly by splitting the value at float precision.
    """
    x, scale = f"double({value})", f"{10**places}D"
    scaled = f"({x} * {scale})"
    x_high = f"double(float({x}))"
    error = f"({x_high} * {scale} - {scaled}) + ({x} - {x_high}) * {scale}"
    tie_adjustment = (
        f"if(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 4, 0D)"
    )
    return F.expr(
        f"if(abs({scaled}) < {2**53}D, rint({scaled} + {tie_adjustment}) / {scale} + 0D, {x})"
    )


def ratio_half_up(
    numerator: str, denominator: str, precision: int, places: int
) -> Column:
    """Round the exact ratio to ``decimal(precision, places)``, ties away from zero; null on division by zero.

    Inputs must have at most two decimal places and the denominator must be non-negative. Integer division
    avoids double rounding. Bigints are used where the values fit, because they are much faster than decimals.
    """
    dividend = f"cast({numerator} AS decimal(26,2))"
    divisor = f"nullif(cast({denominator} AS decimal(24,2)), 0)"
    twice_scale = 2 * 10**places
    bigint_quotient = f"(abs(bigint({dividend} * 100)) * {twice_scale} + bigint({divisor} * 100)) div bigint({divisor} * 200)"
    adjusted = f"(abs({dividend}) * {twice_scale} + {divisor})"
    decimal_quotient = f"cast(({adjusted} - {adjusted} % (2 * {divisor})) / (2 * {divisor}) AS decimal(30,0))"
    unscaled = f"if(greatest(abs({dividend}), {divisor}) < {10 ** (16 - places)}, {bigint_quotient}, {decimal_quotient})"
    signed_unit = f"if({dividend} < 0, -1E-{places}BD, 1E-{places}BD)"
    return F.expr(f"cast({unscaled} * {signed_unit} AS decimal({precision},{places}))")


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as an unrounded double, or 0 if the denominator is 0 or an input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
