"""Tests for rounding and truncating amounts based on their decimal representation."""

import itertools
import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col, lit

from tests import builders
from tests.builders import tick
from tests.compare import records
from tickloom.functions import amounts
from tickloom.functions.clock import HOUR
from tickloom.operators.averages import moving_averages
from tickloom.queries.dashboard import dashboard_volume_by_symbol


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_return_pct_rounds_half_away_from_zero(spark):
    pairs = [
        (20000.0, 20000.01),
        (20000.0, 19999.99),
        (3.0, 4.0),
        (1e-30, 2e-30),
        (1e20, 3e20),
    ]
    actual = evaluate(
        spark, *(amounts.rounded_return_pct(lit(a), lit(b)) for a, b in pairs)
    )
    assert actual == [0.0001, -0.0001, 33.3333, 100.0, 200.0]


def test_total_volumes_are_rounded_from_exact_decimal_sums(spark, tmp_path):
    cases = {
        "half": ([0.001] * 100_005, 100.01),
        "just below": ([2e9, 0.004999], 2_000_000_000.0),
        "large half": ([2e12, 0.004999, 1e-6], 2_000_000_000_000.01),
        "large": ([1e13], 1e13),
        "many digits": ([1234567.0049999, 9.999999999e-8, 1e-17], 1234567.01),
        "huge": ([1e300, 1e19, 0.5], 1e300),
    }
    ticks = [
        tick(n % 50 * 13 * HOUR, symbol=symbol, quantity=quantity)
        for symbol, (quantities, _) in cases.items()
        for n, quantity in enumerate(quantities)
    ]
    data_dir = builders.write_datasets(tmp_path, replay_ticks=ticks)
    totals_df = dashboard_volume_by_symbol(spark, data_dir)
    assert dict(totals_df.collect()) == {
        symbol: total for symbol, (_, total) in cases.items()
    }


def test_exact_product_matches_decimal_arithmetic(spark):
    factors = [0.1, 41000.5, 1e15, 1e7, 1.2345678912e-7, 0.1 + 0.2, 1e-300, 1e300]
    pairs = list(itertools.product(factors, repeat=2))
    product_columns = amounts.exact_product(col("price"), col("quantity"))
    result_df = spark.createDataFrame(
        pairs, "price double, quantity double"
    ).withColumns(product_columns)
    with localcontext(prec=60):
        for price, quantity, integer_part, fractional_part in result_df.collect():
            product = min(
                Decimal(repr(price)) * Decimal(repr(quantity)), Decimal(10**24)
            )
            assert (integer_part, fractional_part) == divmod(
                product.quantize(Decimal("1e-24"), ROUND_DOWN), 1
            )


def test_format_fixed_point_keeps_trailing_zeros_and_has_no_exponent(spark):
    cases = [(1.005, 2), (2.5, 2), (1e-7, 6), (5e-7, 6), (1.2e10, 2), (1e40, 2)]
    actual = evaluate(
        spark,
        *(amounts.format_fixed_point(lit(value), scale) for value, scale in cases),
    )
    assert actual == [
        "1.01",
        "2.50",
        "0.000000",
        "0.000001",
        "12000000000.00",
        f"{10**40}.00",
    ]


def test_truncate_significant_digits_uses_decimal_representation(spark):
    prices = [41278.5, 96.38, 0.29, 1000.0, 999.99, 1.239e-9]
    actual = evaluate(
        spark, *(amounts.truncate_significant_digits(lit(price), 3) for price in prices)
    )
    assert actual == [41200.0, 96.3, 0.29, 1000.0, 999.0, 1.23e-9]


def test_moving_average_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    closes = [
        rng.choice([1.0, 1.01, 1.005, 1.015, 0.0025, 70123.45]) for _ in range(150)
    ]
    candles_df = builders.create_candles_df(
        spark, [tick(n * HOUR, close) for n, close in enumerate(closes)]
    )
    rows = records(moving_averages(candles_df, spans=(2, 7, 25)).orderBy("minute"))
    for span in (2, 7, 25):
        windows = [
            closes[max(0, end - span) : end] for end in range(1, len(closes) + 1)
        ]
        means = [
            sum(Decimal(str(close)) for close in window) / len(window)
            for window in windows
        ]
        expected = [
            float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in means
        ]
        assert [getattr(row, f"ma_{span}") for row in rows] == expected
