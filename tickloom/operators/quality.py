"""Data-quality expectations: named row-level checks that count failures and may drop rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, expr, when

from tickloom.execution import broadcast_if_small
from tickloom.functions.clock import HOUR, MAX_EPOCH_MILLIS, floor_time
from tickloom.operators.parsing import with_trade_columns


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that rows should meet; null fails. Warn-only if `drops` is false."""

    name: str
    condition: str
    drops: bool = True

    @property
    def failed(self) -> Column:
        """A non-null boolean column that is true for rows failing the condition."""
        return expr(f"({self.condition}) IS NOT TRUE")


# Spark sorts NaN above infinity, so the upper bound excludes both.
VALID_PRICE = Expectation("valid_price", "price > 0 AND price < double('Infinity')")
VALID_QUANTITY = Expectation(
    "valid_quantity", "quantity > 0 AND quantity < double('Infinity')"
)
HAS_SYMBOL = Expectation("has_symbol", "symbol IS NOT NULL")
HAS_TIME = Expectation(
    "has_time", f"trade_time BETWEEN 0 AND {MAX_EPOCH_MILLIS}", drops=False
)
WITHIN_BAND = Expectation("within_price_band", "(price < lo OR price > hi) IS NOT TRUE")

TICK_RULES = (VALID_PRICE, VALID_QUANTITY, HAS_SYMBOL, HAS_TIME)


def combine_rules(rules: Sequence[Expectation]) -> Expectation:
    """Combine `rules` into a single `all_rules` expectation, ignoring warn-only rules."""
    conditions = [f"({rule.condition})" for rule in rules if rule.drops]
    return Expectation("all_rules", " AND ".join(conditions) or "true")


def accepted(df: DataFrame, rules: Sequence[Expectation] = TICK_RULES) -> DataFrame:
    """Return the rows that pass every drop rule."""
    return df.filter(combine_rules(rules).condition)


def rejected_rows(
    df: DataFrame, rules: Sequence[Expectation] = TICK_RULES
) -> DataFrame:
    """Return the rows that fail a drop rule, with comma-separated rule names in `failed_rules`."""
    failed_names = [when(rule.failed, rule.name) for rule in rules if rule.drops]
    return df.filter(combine_rules(rules).failed).withColumn(
        "failed_rules", concat_ws(",", *failed_names)
    )


def counters(rules: Sequence[Expectation]) -> list[Column]:
    """Build the `checked` row count and per-rule failure counts, for `agg` or `observe`."""
    failure_counts = [
        count_if(rule.failed).alias(rule.name)
        for rule in (*rules, combine_rules(rules))
    ]
    return [count("*").alias("checked"), *failure_counts]


def unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot one row of `counters` into a row of passed and failed counts per expectation."""
    return counts.unpivot("checked", None, "expectation", "failed").selectExpr(
        "expectation", "checked - failed AS passed", "failed"
    )


def expectation_counts(
    df: DataFrame, rules: Sequence[Expectation] = TICK_RULES
) -> DataFrame:
    """Count passed and failed rows per expectation; a row counts under every rule it fails."""
    return unpivot_counts(df.agg(*counters(rules)))


def hourly_failures(ticks: DataFrame) -> DataFrame:
    """Count failures per hour of `ingest_time`, for batch or streaming input."""
    return (
        ticks.groupBy(floor_time("ingest_time", HOUR).alias("ingest_hour"))
        .agg(
            count("*").alias("row_count"),
            count_if(VALID_PRICE.failed).alias("failed_price"),
            count_if(VALID_QUANTITY.failed).alias("failed_quantity"),
            count_if(HAS_SYMBOL.failed).alias("failed_symbol"),
            count_if(combine_rules(TICK_RULES).failed).alias("dropped"),
            count_if(HAS_TIME.failed).alias("no_time"),
        )
        .withColumn("drop_rate", expr("dropped / row_count"))
    )


def valid_trades(ticks: DataFrame) -> DataFrame:
    """Return the ticks usable for analytics: those passing every drop rule, with a valid time."""
    return with_trade_columns(accepted(ticks).filter(HAS_TIME.condition))


def with_bands(trades: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `has_band` and the `lo` and `hi` bounds checked by `WITHIN_BAND`; NaN means unbounded."""
    bounds = bands.selectExpr(
        "symbol", "nanvl(lo, NULL) AS lo", "nanvl(hi, NULL) AS hi", "true AS has_band"
    )
    return trades.join(broadcast_if_small(bounds), "symbol", "left").fillna(
        False, "has_band"
    )


def filter_within_bands(trades: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the trades within their symbol's price band, or whose symbol has no band."""
    return accepted(with_bands(trades, bands), [WITHIN_BAND]).drop(
        "lo", "hi", "has_band"
    )


def count_band_outcomes(trades_with_bands: DataFrame) -> DataFrame:
    """Count the `with_bands` rows below, above and within the price band per symbol."""
    return trades_with_bands.groupBy("symbol", "has_band").agg(
        count_if(expr("price < lo")).alias("below_count"),
        count_if(expr("price > hi")).alias("above_count"),
        count_if(WITHIN_BAND.failed).alias("failed"),
        count_if(~WITHIN_BAND.failed).alias("passed"),
    )
