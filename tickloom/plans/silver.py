"""Silver layer: parse and validate trades, and quarantine rejected lines."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, now, when
from pyspark.sql.streaming import DataStreamWriter

from tickloom.execution import cached, create_single_row_df
from tickloom.functions.clock import day_partition_filter, to_utc_date
from tickloom.operators import quality
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.quality import TICK_RULES, WITHIN_BAND, Expectation
from tickloom.plans import tables
from tickloom.session import run_concurrently
from tickloom.sources.store import Store
from tickloom.streaming.runner import foreach_batch

# Reprocessed days are written under the first batch id.
FIRST_BATCH = 0


def refine_stream(
    store: Store,
    lines: DataFrame,
    rules: Sequence[Expectation] = TICK_RULES,
    bands: DataFrame | None = None,
) -> DataStreamWriter:
    """Return a stream writer that loads each micro-batch of Bronze lines into Silver."""
    process_batch = partial(append_batch, store, rules=rules, bands=bands)
    return foreach_batch(
        lines, process_batch, store.claim(tables.SILVER_TRADES, "refine_stream")
    )


def append_batch(
    store: Store,
    lines: DataFrame,
    batch_id: int,
    rules: Sequence[Expectation] = TICK_RULES,
    bands: DataFrame | None = None,
    run_no: int | None = None,
) -> None:
    """Parse a batch once and write its valid trades, rejected lines and counts per expectation."""
    ticks, rules = prepare_validation(lines, rules, bands)
    rejected_text = when(quality.combine_rules(rules).failed, col("raw_line"))
    with cached(ticks.withColumn("raw_line", rejected_text)) as ticks:
        metrics = Observation()
        # Collect metrics in the write tasks so the counts stay exact under task retries.
        observed_ticks = ticks.observe(metrics, *quality.counters(rules))
        store.write_batch(
            tables.SILVER_TRADES, quality.accepted(observed_ticks, rules), batch_id
        )
        run_concurrently(
            store.spark,
            lambda: store.write_batch(
                tables.QUARANTINE, quality.rejected_rows(ticks, rules), batch_id
            ),
            lambda: _write_expectation_log(store, metrics.get, batch_id, run_no),
        )


def log_idle_run(
    store: Store, run_no: int, rules: Sequence[Expectation], bands: DataFrame | None
) -> None:
    """Log zero counts for a run with no new lines, under a negative batch id to avoid conflicts."""
    rules = rules if bands is None else (*rules, WITHIN_BAND)
    metric_names = [
        "checked",
        *(rule.name for rule in (*rules, quality.combine_rules(rules))),
    ]
    _write_expectation_log(store, dict.fromkeys(metric_names, 0), -run_no, run_no)


def expectation_history(store: Store) -> DataFrame:
    """Return passed and failed line counts per run and expectation from the expectation log."""
    totals = (F.sum(name).alias(name) for name in ("passed", "failed"))
    return (
        store.read(tables.EXPECTATION_LOG).groupBy("run_no", "expectation").agg(*totals)
    )


def reprocess_days(
    store: Store,
    lines: DataFrame,
    start_date: date,
    end_date: date,
    rules: Sequence[Expectation] = TICK_RULES,
    bands: DataFrame | None = None,
) -> list[date]:
    """Rebuild an inclusive range of trade dates from Bronze `lines` and return those dates.

    Overwrites both trades and quarantined lines. A day with no remaining valid trades becomes
    empty; days outside the range are unchanged.
    """
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    ticks, rules = prepare_validation(lines, rules, bands)
    stale_partitions = [
        part for day in days for part in store.partitions(tables.SILVER_TRADES, day=day)
    ]
    with cached(
        ticks.filter(day_partition_filter(days)).withColumn(
            "batch_id", lit(FIRST_BATCH)
        )
    ) as ticks:
        store.overwrite(
            tables.SILVER_TRADES, quality.accepted(ticks, rules), stale_partitions
        )
        unaffected = store.read(tables.QUARANTINE).filter(
            ~coalesce(day_partition_filter(days), lit(False))
        )
        rejected = quality.rejected_rows(ticks, rules).select(*unaffected.columns)
        store.replace(tables.QUARANTINE, unaffected.union(rejected))
    return days


def rejected_lines(
    lines: DataFrame,
    rules: Sequence[Expectation] = TICK_RULES,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the original lines that fail validation, with violations listed in `failed_rules`."""
    return quality.rejected_rows(*prepare_validation(lines, rules, bands)).select(
        *lines.columns, "failed_rules"
    )


def split_by_band(store: Store, trades: DataFrame, bands: DataFrame) -> DataFrame:
    """Write in-band and out-of-band trades to separate tables and return counts per symbol."""
    trades_with_bands = quality.with_bands(trades, bands)
    run_concurrently(
        store.spark,
        lambda: store.replace(
            tables.IN_BAND_TRADES, quality.accepted(trades_with_bands, [WITHIN_BAND])
        ),
        lambda: store.replace(
            tables.OUT_OF_BAND_TRADES,
            quality.rejected_rows(trades_with_bands, [WITHIN_BAND]),
        ),
    )
    passed = store.read(tables.IN_BAND_TRADES).select("symbol", "has_band")
    failed = store.read(tables.OUT_OF_BAND_TRADES).withColumn("has_band", lit(True))
    return quality.count_band_outcomes(
        passed.unionByName(failed, allowMissingColumns=True)
    )


def prepare_validation(
    lines: DataFrame, rules: Sequence[Expectation], bands: DataFrame | None
) -> tuple[DataFrame, Sequence[Expectation]]:
    """Return parsed ticks with the columns needed for validation, and the full set of rules."""
    ticks = parse_ticks(lines).withColumn("day", to_utc_date("trade_ts"))
    if bands is None:
        return ticks, rules
    return quality.with_bands(ticks, bands), (*rules, WITHIN_BAND)


def _write_expectation_log(
    store: Store, counts: dict[str, int], batch_id: int, run_no: int | None
) -> None:
    log_entries = quality.unpivot_counts(create_single_row_df(store.spark, **counts))
    log_entries = log_entries.withColumns(
        {"run_no": lit(run_no).cast("int"), "checked_at": now()}
    )
    store.write_batch(tables.EXPECTATION_LOG, log_entries, batch_id)
