"""Builders for small test inputs. All symbols, prices and malformed lines are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import DAY, HOUR, MINUTE, SECOND
from tickloom.operators.candles import minute_candles
from tickloom.operators.quality import valid_trades

# 2024-03-06T00:00:00Z
START = 1709683200000

_TIMESTAMP_TYPE = pa.timestamp("ms", "UTC")
SCHEMAS = {
    "replay_ticks": pa.schema(
        {
            "symbol": pa.string(),
            "trade_id": pa.int64(),
            "price": pa.float64(),
            "quantity": pa.float64(),
            "trade_time": pa.int64(),
            "is_buyer_maker": pa.bool_(),
            "ingest_time": _TIMESTAMP_TYPE,
        }
    ),
    "landing_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "raw_line": pa.string()}
    ),
    "landing_files": pa.schema(
        {
            "file_name": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": _TIMESTAMP_TYPE,
        }
    ),
    "feed_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "received_at": _TIMESTAMP_TYPE,
            "raw_message": pa.string(),
        }
    ),
    "line_corrections": pa.schema(
        {
            "correction_id": pa.int64(),
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "corrected_line": pa.string(),
        }
    ),
    "price_bands": pa.schema(
        {"symbol": pa.string(), "lo": pa.float64(), "hi": pa.float64()}
    ),
    "feed_subscriptions": pa.schema(
        {"symbol": pa.string(), "added_at": _TIMESTAMP_TYPE}
    ),
}


class Tick(NamedTuple):
    """A replayed tick, with both timestamps in epoch milliseconds."""

    symbol: str | None
    trade_id: int | None
    price: float | None
    quantity: float | None
    trade_time: int | None
    is_buyer_maker: bool | None
    ingest_time: int


def tick(
    at, price=100.0, symbol="AAA", trade_id=1, quantity=1.0, delay=0, maker=False
) -> Tick:
    """Build a tick traded `at` milliseconds after `START`, ingested `delay` milliseconds later."""
    return Tick(
        symbol, trade_id, price, quantity, START + at, maker, START + at + delay
    )


def table(dataset: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = SCHEMAS[dataset]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, dataset: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(cast_to_microseconds(table(dataset, rows)))


def create_trades_df(spark: SparkSession, ticks: Iterable[Tick]) -> DataFrame:
    return valid_trades(create_df(spark, "replay_ticks", ticks))


def create_candles_df(spark: SparkSession, ticks: Iterable[Tick]) -> DataFrame:
    return minute_candles(create_trades_df(spark, ticks))


def cast_to_microseconds(arrow_table: pa.Table) -> pa.Table:
    micros_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(micros_type) if field.type == _TIMESTAMP_TYPE else field
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(fields))


def write_datasets(folder: Path, **datasets: Iterable[Sequence]) -> str:
    """Write each named dataset to a Parquet file in `folder` and return the folder path."""
    for name, rows in datasets.items():
        pq.write_table(
            cast_to_microseconds(table(name, rows)), folder / f"{name}.parquet"
        )
    return str(folder)


def wire_line(trade: Tick, wire_format: str = "raw") -> str:
    """Serialize a tick as a JSON line in the `raw`, `normalised` or `enveloped` format."""
    if wire_format == "normalised":
        return json.dumps(
            trade._asdict() | {"ingest_time": "2024-03-06T00:00:00+00:00"}
        )
    payload = {
        "e": "trade",
        "E": trade.ingest_time,
        "s": trade.symbol,
        "t": trade.trade_id,
        "p": str(trade.price),
        "q": str(trade.quantity),
        "T": trade.trade_time,
        "m": trade.is_buyer_maker,
        "M": True,
    }
    return json.dumps(
        {"stream": "aaa@trade", "data": payload}
        if wire_format == "enveloped"
        else payload
    )


def build_landing_rows(
    lines_by_file: Mapping[str, Sequence[str]],
) -> list[tuple[str, int, str]]:
    """Build `landing_lines` rows from a mapping of file names to their lines."""
    return [
        (file_name, line_no, line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_landing_file(folder: Path, file_name: str, ticks: Iterable[Tick]) -> None:
    """Write ticks to a landing file, cycling through the wire formats."""
    wire_formats = ("raw", "normalised", "enveloped")
    lines = [
        wire_line(trade, wire_formats[index % 3]) for index, trade in enumerate(ticks)
    ]
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text("\n".join([*lines, " \t", ""]))


def generate_market_ticks(seed: int = 7) -> list[Tick]:
    """Generate three overnight sessions with momentum, a market factor and some late arrivals."""
    rng = random.Random(seed)
    sessions = [(22 * HOUR, 260), (DAY + 23 * HOUR, 70), (3 * DAY + 21 * HOUR, 300)]
    minutes = [
        start + step * MINUTE for start, length in sessions for step in range(length)
    ]
    market_returns = {
        minute: rng.gauss(0, 0.002 if minute // HOUR % 2 else 0.0005)
        for minute in minutes
    }
    ticks = []
    for symbol, price, beta, trade_probability in [
        ("AAA", 40_000.0, 1.0, 1.0),
        ("BBB", 2_500.0, 1.3, 0.95),
        ("CCC", 900.0, -0.8, 0.9),
        ("DDD", 300.0, 0.0, 0.8),
        ("RARE", 50.0, 0.0, 0.06),
    ]:
        log_return = 0.0
        for minute in minutes:
            log_return = (
                0.4 * log_return + beta * market_returns[minute] + rng.gauss(0, 0.0006)
            )
            price *= math.exp(log_return)
            for _ in range(
                rng.randint(1, 4) if rng.random() < trade_probability else 0
            ):
                ticks.append(
                    tick(
                        at=minute + rng.randrange(60) * SECOND,
                        price=round(price * rng.gauss(1, 0.0001), 2),
                        symbol=symbol,
                        trade_id=len(ticks),
                        quantity=round(rng.lognormvariate(0, 1), 6),
                        delay=rng.randrange(
                            2 * DAY if rng.random() < 0.05 else 5 * SECOND
                        ),
                        maker=rng.random() < 0.5,
                    )
                )
    return ticks


def build_edge_case_ticks() -> list[Tick]:
    """Build ticks covering invalid values, duplicates, ties and other edge cases."""
    base_tick = tick(HOUR, 10.0, "ODD", 5)
    ticks = [base_tick] * 40
    for invalid_value in (None, 0.0, -1.0, math.nan, math.inf):
        ticks += [
            base_tick._replace(price=invalid_value),
            base_tick._replace(quantity=invalid_value),
        ]
    ticks += [
        base_tick._replace(trade_time=t)
        for t in (None, -1, 0, START // 1000, START * 1000)
    ]
    ticks += [
        base_tick._replace(symbol=s)
        for s in (None, "", "odd", "ODD ", "ÖDD", 'O"D\\D', "{}")
    ]
    ticks += [
        base_tick._replace(trade_id=trade_id, price=price)
        for trade_id in (None, -(2**63), -7, 2**21 - 1, 2**21, 2**63 - 1)
        for price in (9.995, 10.01, 3_000_000.5)
    ]
    ticks += [
        base_tick._replace(is_buyer_maker=None),
        base_tick._replace(ingest_time=START),
    ]
    ticks += [
        tick(DAY - 1, 11.0, "ODD", 8),
        tick(DAY, 12.0, "ODD", 9, delay=3 * MINUTE),
    ]
    ticks += [tick(DAY + (n - 40) * MINUTE, 0.29, "FLAT", n) for n in range(80)]
    return ticks


def build_edge_case_lines() -> list[str]:
    """Build landing lines that are deliberately malformed or unusual."""
    base_line = wire_line(tick(HOUR, 10.0, "ODD", 5))
    return [
        *(
            "",
            " \t",
            "null",
            "17",
            "[1, 2]",
            "{}",
            "{bad",
            "not json",
            f"[{base_line}]",
        ),
        *(
            base_line,
            base_line,
            f"  {base_line}\t",
            base_line[:-1],
            base_line[:40],
            base_line + base_line,
            base_line + " x",
        ),
        *(
            base_line + ",null] junk",
            f"{base_line},{base_line}]",
            f'{base_line},{base_line}],"more":[1',
            base_line + "]}",
        ),
        *(base_line[:-1] + ',"m":"\\{}', base_line[:-1] + ',"data":{"x":"\\{}}'),
        base_line.replace('"', "'"),
        base_line.replace('"trade"', '"aggTrade"'),
        base_line.replace('"trade"', "null"),
        base_line.replace('"ODD"', "17"),
        base_line.replace('"ODD"', '"[ODD]"'),
        *(
            base_line.replace('"10.0"', price)
            for price in ('"NaN"', '"1,5"', '"1e1"', "2.5E-1", "[]")
        ),
        *(
            base_line.replace('"t": 5', f'"t": {t}')
            for t in ('"6"', "5.5", 2**63, "true")
        ),
        base_line.replace("false", '"false"'),
        base_line.replace("false", '"no"'),
        base_line.replace("}", ', "data": null}'),
        base_line.replace(
            "}", ', "data": "text", "a.b": {"p": "1"}, "": [], "née": "\\u00e9\\n"}'
        ),
        f'{{"s": "OUTER", "data": {base_line[:-1]}, "venue": 1.5}}}}',
    ]
