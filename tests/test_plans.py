"""Tests for physical plan properties that affect performance at scale."""

import contextlib
import io
import re

import pytest

from tests import builders
from tickloom.execution import broadcast_if_small, make_scratch_path
from tickloom.operators import quality
from tickloom.operators.averages import moving_averages
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.summaries import daily_summary
from tickloom.queries import charts, dashboard, flow, indicators, inputs, models
from tickloom.queries.quality import trade_id_gaps
from tickloom.sources.datasets import LANDING_LINES


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def averages(spark, data_dir):
    return moving_averages(inputs.load_candles(spark, data_dir))


def test_ticks_are_hash_aggregated_before_any_shuffle_or_sort(spark, data_dir):
    plan = get_executed_plan(daily_summary(inputs.load_candles(spark, data_dir)))
    first_stage = plan.rsplit("Exchange", 1)[1]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage
    assert (
        "PushedFilters: [IsNotNull" in first_stage and "ingest_time" not in first_stage
    )
    assert len(re.findall(r"Exchange .*\n.*Aggregate\(.*partial_", plan)) == plan.count(
        "Exchange"
    )


def test_notional_bars_shuffle_trades_once(spark, data_dir):
    plan = get_executed_plan(flow.notional_bars(spark, data_dir))
    assert len(re.findall(r"Exchange .*\n.*Union", plan)) == 1
    assert "rangepartitioning" not in plan and not re.search(
        r"Scan ExistingRDD\[symbol", plan
    )


def test_anomaly_scores_join_ticks_to_candles_once(spark, data_dir):
    plan = get_executed_plan(models.trade_anomaly_scores(spark, data_dir))
    assert "FileScan" not in plan and not re.search(r"Join .*minute", plan)


def test_downstream_filters_do_not_duplicate_json_parsing(spark, data_dir):
    trades = quality.accepted(parse_ticks(LANDING_LINES.read(spark, data_dir)))
    plan = get_executed_plan(trades.filter("trade_ts IS NOT NULL"))
    # The second from_json runs only for malformed lines.
    assert plan.count("from_json") == 2 and re.search(
        r"CASE WHEN .*_flaw.* THEN .*from_json", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        averages,
        indicators.ema_macd,
        indicators.rsi_and_true_range,
        indicators.bollinger_bands,
        charts.rolling_24h_stats,
        flow.daily_twap,
        trade_id_gaps,
    ],
    ids=lambda query: query.__name__,
)
def test_window_queries_scan_ticks_once_and_use_bounded_partitions(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(r"SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\(symbol#\d+, (minute|trade_ts|trade_id)#", plan
    )


def test_largest_trades_applies_partial_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(flow.largest_trades(spark, data_dir)),
    )


def test_symbol_filter_is_pushed_down_to_tick_scan(spark, data_dir):
    first_stage = get_executed_plan(
        dashboard.verify_first_candles(spark, data_dir)
    ).rsplit("Exchange", 1)[1]
    assert inputs.LEAD_SYMBOL in first_stage


def test_lookup_is_broadcast_only_within_size_threshold(spark, data_dir):
    trades = inputs.load_trades(spark, data_dir)
    lookup = builders.create_df(spark, "price_bands", [(inputs.LEAD_SYMBOL, 1.0, 2.0)])
    assert "Broadcast" in get_executed_plan(
        trades.join(broadcast_if_small(lookup, 100), "symbol")
    )
    assert "Broadcast" not in get_executed_plan(
        trades.join(broadcast_if_small(lookup, 10), "symbol")
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
