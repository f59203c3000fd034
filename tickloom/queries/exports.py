"""Exports of valid trades. Each query writes files and returns the data read back from them."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.execution import make_scratch_path
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.quality import accepted
from tickloom.plans import exports
from tickloom.queries import inputs
from tickloom.queries.sql import TRADES_CTE
from tickloom.sources.landing import read_lines


def trades_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trades of all symbols in chronological order with global sequence numbers.

    Replays and backtests need a total order. Ties are broken by id, symbol, price and quantity.
    """
    output_dir = make_scratch_path(spark, "sequence")
    exports.write_sequence(inputs.load_trades(spark, data_dir), output_dir)
    return exports.read_sequence(spark, output_dir)


TRADE_SEQUENCE_SQL = f"""
WITH {TRADES_CTE}
SELECT row_number() OVER (ORDER BY trade_time, trade_id NULLS FIRST, symbol, price, quantity)
           AS seq,
       trade_ts, trade_id, symbol, price, quantity
FROM trades"""


def wire_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trades as JSON lines in the exchange's short-key format.

    Compatible with live feed consumers. Prices are rounded to two decimals and quantities to six.
    """
    output_dir = make_scratch_path(spark, "wire")
    exports.write_wire_lines(inputs.load_trades(spark, data_dir), output_dir)
    return exports.read_wire_lines(spark, output_dir)


WIRE_LINES_SQL = f"""
WITH {TRADES_CTE}
SELECT symbol, trade_id,
       round(price::VARCHAR::DECIMAL(38, 18), 2)::VARCHAR AS price_text,
       round(quantity::VARCHAR::DECIMAL(38, 18), 6)::VARCHAR AS quantity_text,
       trade_time, is_buyer_maker,
       json_object('e', 'trade', 'E', trade_time, 's', symbol, 't', trade_id, 'p', price_text,
                   'q', quantity_text, 'T', trade_time, 'm', is_buyer_maker, 'M', true)::VARCHAR
           AS wire_line
FROM trades"""


def wire_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trades in the wire format, then parse and validate them as a consumer would.

    Shows the format's precision loss: amounts are rounded, and trades whose price or quantity
    rounds to zero are dropped.
    """
    output_dir = make_scratch_path(spark, "wire")
    exports.write_wire_lines(inputs.load_trades(spark, data_dir), output_dir)
    trades = accepted(parse_ticks(read_lines(spark, output_dir).select("raw_line")))
    return trades.select(
        "symbol", "trade_id", "price", "quantity", "trade_ts", "is_buyer_maker"
    )


ROUNDED_TRADES_SQL = f"""
SELECT symbol, trade_id, price_text::DOUBLE AS price, quantity_text::DOUBLE AS quantity,
       epoch_ms(trade_time) AS trade_ts, is_buyer_maker
FROM ({WIRE_LINES_SQL}) WHERE price > 0 AND quantity > 0"""
