import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cardpulse.functions.dates import (
    monthly_dates,
    months_before,
    parse_date,
    truncate_to_seconds,
)
from cardpulse.functions.numbers import money_sum, ratio_half_up, round_half_even
from cardpulse.functions.text import normalize_city, parse_flag
from cardpulse.sources.scratch import create_small_dataframe


def apply(spark, values, data_type, expression) -> list:
    return [
        result
        for (result,) in create_small_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_round_half_even_uses_exact_binary_value(spark):
    rng = random.Random(1)
    for scale in (1, 2, 3, 4):
        ties = [(rng.randrange(-(10**7), 10**7) + 0.5) / 10**scale for _ in range(3000)]
        values = [
            *ties,
            2.675,
            0.125,
            1.005,
            42.25,
            1.5625,
            0.0005,
            -0.00005,
            1e15 + 0.5,
        ]
        assert apply(spark, values, "double", round_half_even("x", scale)) == [
            round(x, scale) for x in values
        ]


def test_round_half_even_does_not_return_negative_zero(spark):
    assert apply(
        spark, [-0.00001, None], "double", round_half_even("x", 2).cast("string")
    ) == ["0.0", None]


def test_ratio_half_up_rounds_once_with_ties_away_from_zero(spark):
    just_below_tie = ("99999999999999999.99", "2000000000000000000000")
    pairs = [
        ("1", "8"),
        ("-1", "20000"),
        ("-1", "20000.01"),
        ("2", "3"),
        ("-999999999999.99", "7"),
        just_below_tie,
    ]
    df = create_small_dataframe(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(24,2), b decimal(24,2)",
    )

    def compute_expected_ratio(numerator: str, denominator: str) -> Decimal:
        exact_ratio = Fraction(numerator) / Fraction(denominator)
        return (
            Decimal(
                int(abs(exact_ratio) * 10**4 + Fraction(1, 2))
                * (1 if exact_ratio > 0 else -1)
            )
            / 10**4
        )

    assert [r[0] for r in df.select(ratio_half_up("a", "b", 24, 4)).collect()] == [
        compute_expected_ratio(*pair) for pair in pairs
    ]
    assert df.select(ratio_half_up("a", "0", 24, 4)).first()[0] is None


def test_money_sum_is_exact_when_cents_exceed_bigint_range(spark):
    df = spark.range(10_000_000).selectExpr(
        "cast(9999999999.99 AS decimal(12,2)) AS amount", "id"
    )
    assert tuple(df.agg(money_sum(), money_sum("id < 0")).first()) == (
        Decimal("9999999999.99") * 10_000_000,
        0,
    )


def test_money_sum_matches_decimal_sum(spark):
    df = spark.range(200_000).selectExpr(
        "cast(xxhash64(id) % 1000000000000 * 0.01 AS decimal(12,2)) AS amount"
    )
    actual, expected = df.agg(money_sum(), F.sum("amount")).first()
    assert actual == expected


def test_parse_date_prefers_month_first_and_falls_back_to_day_first(spark):
    valid_dates = {
        "2026-03-04": date(2026, 3, 4),
        "03/04/2026": date(2026, 3, 4),
        "25/03/2026": date(2026, 3, 25),
        "3/4/2026": date(2026, 3, 4),
    }
    out_of_range_dates = ["2026-02-30", "31/31/2025", "0000-01-01"]
    invalid_dates = [
        *out_of_range_dates,
        None,
        "x",
        " 2026-03-04",
        "2026-03-04\n",
        "2026-3-4",
        "003/4/2026",
    ]
    parsed = apply(
        spark, [*valid_dates, *invalid_dates], "string", parse_date(F.col("x"))
    )
    assert parsed == [*valid_dates.values(), *[None] * len(invalid_dates)]
    assert apply(
        spark, ["03/04/2026"], "string", parse_date(F.col("x"), day_first=True)
    ) == [date(2026, 4, 3)]


def test_truncate_to_seconds_ignores_dst_and_floors_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 15, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        None,
    ]
    expected = [ts and ts.replace(microsecond=0) for ts in timestamps]
    assert (
        apply(spark, timestamps, "timestamp_ntz", truncate_to_seconds("x")) == expected
    )


def test_month_arithmetic_clamps_to_month_end():
    assert months_before(date(2026, 3, 31), 1) == date(2026, 2, 28)
    assert monthly_dates(date(2026, 1, 5), 3) == [
        date(2025, 11, 5),
        date(2025, 12, 5),
        date(2026, 1, 5),
    ]


def test_parse_flag_accepts_only_exact_true_literals(spark):
    raw_flags = ["TRUE", "1", "1.0", "yes", " 1", "0", None]
    assert apply(spark, raw_flags, "string", parse_flag(F.col("x"))) == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_normalize_city_lowercases_and_strips_accents_and_trailing_spaces(spark):
    spellings = [
        "Brévamoor ",
        "BRÉVAMOOR",
        "Brévamoor",
        " brevamoor",
        "ЗОРВИНИКА",
        "霧鐘湊 ",
        None,
    ]
    expected = [
        "brevamoor",
        "brevamoor",
        "brevamoor",
        " brevamoor",
        "зорвиника",
        "霧鐘湊",
        None,
    ]
    assert apply(spark, spellings, "string", normalize_city(F.col("x"))) == expected


def test_normalize_city_maps_stroked_letters_to_ascii(spark):
    assert apply(
        spark, ["Łódź", "TROMSØ", "Đà Nẵng"], "string", normalize_city(F.col("x"))
    ) == ["lodz", "tromso", "da nang"]
