"""End-to-end medallion pipeline: landing folder, Bronze, Silver trades, candles and Gold."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tickloom.execution import materialize
from tickloom.operators.quality import TICK_RULES, Expectation
from tickloom.plans import amendments, bronze, gold, silver, tables
from tickloom.session import run_concurrently
from tickloom.sources.folders import Counters
from tickloom.sources.landing import deliver
from tickloom.sources.store import SYMBOL_BUCKETS, Store

SERVED_TABLES = (
    tables.BRONZE_TICKS,
    tables.SILVER_TRADES,
    tables.CANDLES,
    tables.DAILY_SUMMARY,
    tables.MOVING_AVERAGES,
    tables.SIGNALS,
)
_AUXILIARY_TABLES = (
    tables.SCHEMA_VERSIONS,
    tables.EXPECTATION_LOG,
    tables.QUARANTINE,
    tables.REPAIRS,
    tables.WITHDRAWN_FILES,
    tables.WITHDRAWN_TRADES,
    *gold.PARTS.tables,
)


@dataclass(frozen=True)
class Medallion:
    """Pipeline that loads `store` from `landing`, a folder or a stream of numbered Bronze lines.

    Silver validates against `rules` and the optional price `bands`. Every method that writes
    first completes any pending work from an interrupted operation.
    """

    store: Store
    landing: str | DataFrame
    rules: Sequence[Expectation] = TICK_RULES
    bands: DataFrame | None = None

    def refresh(self, full: bool = False) -> None:
        """Update all tables from the landed files in a single numbered run.

        Reads only new files and resumes any interrupted run. With `full`, rebuilds everything from
        the source files, discarding earlier repairs and withdrawals. The old tables remain
        available until the new ones are complete.
        """
        swap_state = Counters(self.store.spark, f"{self.store.root}/_counters")
        if not full and not swap_state["unfinished"]:
            self._run()
            return
        with self.store.replacing(
            (*SERVED_TABLES, *_AUXILIARY_TABLES)
        ) as staging_store:
            replace(self, store=staging_store)._run()
            # Force another full refresh if only some of the new tables get published.
            swap_state["unfinished"] = 1
        swap_state["unfinished"] = 0

    def backfill(self, start_date: date, end_date: date) -> None:
        """Reprocess an inclusive range of trade dates from Bronze to Gold with the current rules.

        An interrupted backfill must be rerun; an incremental refresh does not resume it.
        """
        self._catch_up()
        lines = amendments.amended_lines(self.store)
        days = silver.reprocess_days(
            self.store, lines, start_date, end_date, self.rules, self.bands
        )
        partitions = [
            {"day": str(day), "bucket": str(bucket)}
            for day in days
            for bucket in range(SYMBOL_BUCKETS)
        ]
        gold.restate(self.store, self.store.read(tables.SILVER_TRADES), partitions)

    def compact_bronze(self, file_bytes: int = bronze.COMPACTED_FILE_BYTES) -> None:
        """Compact the small files in Bronze without changing its contents."""
        counters = self._catch_up()
        if counters["inspected"] < counters["ingested"]:
            self._run()
        bronze.compact_ingested(self.store, file_bytes)

    def repair(self, corrections: DataFrame) -> None:
        """Reprocess quarantined lines through Silver and Gold using their corrected text.

        Among a line's `corrections` (`file_name`, `line_no`, `corrected_line`), only the highest
        `correction_id` is used. If it is not a valid trade, the line stays quarantined.
        """
        counters = self._catch_up()
        repair_id = counters["repairs"]
        amendments.record_repair(
            self.store, corrections, repair_id, self.rules, self.bands
        )
        counters["repairs"] = repair_id + 1
        self._catch_up()

    def withdraw(self, files: DataFrame) -> None:
        """Remove trades in `files`, a subset of `source_files`, from Silver, candles and Gold."""
        counters = self._catch_up()
        withdrawal_id = counters["withdrawals"]
        amendments.record_withdrawal(self.store, files, withdrawal_id)
        counters["withdrawals"] = withdrawal_id + 1
        self._catch_up()

    def recover(self, messages: DataFrame) -> DataFrame:
        """Land and ingest the trades in the feed's `messages` that are missing from Silver.

        Returns the recovered trades. Pending files are ingested first to avoid duplicate recovery.
        """
        self.refresh()
        missing_trades = materialize(
            amendments.find_missing_trades(self.store, messages, self.rules, self.bands)
        )
        if not missing_trades.isEmpty():
            write_payloads = missing_trades.select("payload").write.text
            deliver(
                self.store.spark,
                self.landing,
                f"recovered-{uuid.uuid4().hex}",
                write_payloads,
            )
            self.refresh()
        return missing_trades

    def rejected_lines(self) -> DataFrame:
        """Return the unresolved quarantined lines with their source and rejection reasons."""
        return amendments.unresolved_quarantined_lines(self.store)

    def source_files(self) -> DataFrame:
        """Return the distinct `_ingest_file` values in Bronze."""
        return self.store.read(tables.BRONZE_TICKS).select("_ingest_file").distinct()

    def inventory(self, previous_signals: DataFrame) -> DataFrame:
        """Count trades, unresolved quarantined lines, and current and removed signals by symbol."""
        join_keys = ["symbol", "minute", "signal"]
        signals = self.store.read(tables.SIGNALS)
        datasets = {
            "trade_rows": self.store.read(tables.SILVER_TRADES),
            "quarantined_rows": self.rejected_lines(),
            "buy_signals": signals.filter("signal = 'BUY'"),
            "sell_signals": signals.filter("signal = 'SELL'"),
            "withdrawn_signals": previous_signals.join(signals, join_keys, "anti"),
        }
        tagged = (
            datasets[name].select("symbol", lit(name).alias("kind"))
            for name in datasets
        )
        counts = (count_if(col("kind") == name).alias(name) for name in datasets)
        return reduce(DataFrame.union, tagged).groupBy("symbol").agg(*counts)

    def _run(self) -> None:
        counters = self._claim()
        bronze.ingest(self.store, self.landing)
        run_no = counters["runs"] + 1
        track_schema = partial(
            bronze.track_schema, self.store, run_no, counters["inspected"]
        )
        run_concurrently(self.store.spark, self._catch_up, track_schema)
        if counters["inspected"] == counters["ingested"]:
            silver.log_idle_run(self.store, run_no, self.rules, self.bands)
        counters.update(runs=run_no, inspected=counters["ingested"])

    def _claim(self) -> Counters:
        for table in (tables.SILVER_TRADES, tables.CANDLES):
            self.store.claim(table, "medallion")
        return self.store.counters(tables.BRONZE_TICKS)

    def _catch_up(self) -> Counters:
        """Apply pending amendments, then process new Bronze batches through Silver and Gold."""
        store, counters = self.store, self._claim()
        for table in SERVED_TABLES:
            store.open(table)
        bronze.finish_compaction(store)
        for withdrawal_id in counters.catch_up("withdrawn", counters["withdrawals"]):
            amendments.apply_withdrawal(store, withdrawal_id)
        for repair_id in counters.catch_up("repaired", counters["repairs"]):
            amendments.apply_repair(store, repair_id, repair_id + counters["folded"])
        run_no = counters["runs"] + 1
        for batch_id in counters.catch_up("refined", counters["ingested"]):
            lines = store.read_batch(tables.BRONZE_TICKS, batch_id)
            silver.append_batch(store, lines, batch_id, self.rules, self.bands, run_no)
        for batch_id in counters.catch_up("folded", counters["refined"]):
            trades = store.read_batch(tables.SILVER_TRADES, batch_id)
            gold.merge_trades(store, trades, batch_id + counters["repaired"])
        return counters
