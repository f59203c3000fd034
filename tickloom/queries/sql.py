"""Shared common table expressions and helpers for building the queries' DuckDB SQL."""

_VALID_TRADES = """
    SELECT *, epoch_ms(trade_time) AS trade_ts, price * quantity AS notional,
           epoch_ms(trade_time // 60000 * 60000) AS minute, epoch_ms(trade_time)::DATE AS day
    FROM replay_ticks
    WHERE symbol IS NOT NULL AND price > 0 AND isfinite(price) AND quantity > 0
      AND isfinite(quantity) AND trade_time BETWEEN 0 AND 253402300799999"""

TRADES_CTE = f"trades AS ({_VALID_TRADES})"

OUT_OF_BAND = "coalesce((price < lo AND NOT isnan(lo)) OR price > hi, false)"

TRADES_IN_BAND_CTE = f"""trades AS (
    SELECT valid.* FROM ({_VALID_TRADES}) valid LEFT JOIN price_bands USING (symbol)
    WHERE NOT {OUT_OF_BAND})"""

ON_TIME_TRADES_CTE = f"""valid AS ({_VALID_TRADES}), trades AS (
    SELECT * FROM valid
    WHERE epoch_us(ingest_time) < epoch_us(minute + INTERVAL 3 MINUTE)
      AND epoch_us(minute + INTERVAL 3 MINUTE) <= (SELECT max(epoch_us(ingest_time)) FROM valid))"""

TRADE_ORDER_BY = "ORDER BY trade_time, trade_id NULLS FIRST, price"

OHLC_AGGS = f"""first(price {TRADE_ORDER_BY}) AS open, max(price) AS high, min(price) AS low,
    last(price {TRADE_ORDER_BY}) AS close"""

TOTAL_AGGS = (
    "sum(quantity) AS volume, sum(notional) AS notional, count(*) AS trade_count"
)

CANDLES_CTE = f"candles AS (SELECT symbol, minute, {OHLC_AGGS}, {TOTAL_AGGS} FROM trades GROUP BY ALL)"

SYMBOL_MINUTE_WINDOW = "PARTITION BY symbol ORDER BY minute"

RETURNS_CTE = """returns AS (
    SELECT now.symbol, now.minute, ln(now.close / before.close) AS log_return
    FROM candles now JOIN candles before
      ON now.symbol = before.symbol AND now.minute = before.minute + INTERVAL 1 MINUTE
    WHERE abs(ln(now.close / before.close)) <= 0.1)"""


def to_fixed_point(amount: str) -> str:
    """Build DuckDB SQL that converts an amount to an exact fixed-point integer scaled by 1e8."""
    return f"({amount}::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build DuckDB SQL that divides integers to the nearest integer, rounding half away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))"


_SCALED_DAY_CHANGE = (
    f"1000000 * ({to_fixed_point('day_close')} - {to_fixed_point('day_open')})"
)

DAILY_SUMMARY_CTE = f"""days AS (
    SELECT *, {rounded_ratio(_SCALED_DAY_CHANGE, to_fixed_point("day_open"))} / 10000 AS day_return_pct
    FROM (SELECT symbol, minute::DATE AS day, arg_min(open, minute) AS day_open,
                 max(high) AS day_high, min(low) AS day_low, arg_max(close, minute) AS day_close,
                 sum(volume) AS day_volume, sum(notional) / sum(volume) AS vwap,
                 stddev_samp(close) AS minute_close_volatility,
                 sum(trade_count)::BIGINT AS day_trade_count
          FROM candles GROUP BY ALL))"""


def _mean_in_cents(window: str) -> str:
    close_sum = f"sum({to_fixed_point('close')}) OVER {window}"
    return rounded_ratio(close_sum, f"(1000000 * count(*) OVER {window})")


MOVING_AVERAGES_CTE = f"""averages AS (
    SELECT symbol, minute, close, {_mean_in_cents("fast")} / 100 AS ma_7,
           {_mean_in_cents("slow")} / 100 AS ma_25, volume, high - low AS range
    FROM candles
    WINDOW fast AS ({SYMBOL_MINUTE_WINDOW} ROWS 6 PRECEDING), slow AS ({SYMBOL_MINUTE_WINDOW} ROWS 24 PRECEDING))"""

SIGNALS_CTE = f"""means AS (
    SELECT symbol, minute, close, row_number() OVER ({SYMBOL_MINUTE_WINDOW}) AS place,
           avg(close) OVER ({SYMBOL_MINUTE_WINDOW} ROWS 6 PRECEDING) AS ma_7,
           avg(close) OVER ({SYMBOL_MINUTE_WINDOW} ROWS 24 PRECEDING) AS ma_25
    FROM candles
), gaps AS (
    SELECT *, if(abs(ma_7 - ma_25) <= 1e-10 * close, 0, ma_7 - ma_25) AS gap FROM means
), signals AS (
    SELECT symbol, minute,
           CASE WHEN gap > 0 AND lag(gap) OVER ({SYMBOL_MINUTE_WINDOW}) <= 0 THEN 'BUY'
                WHEN gap < 0 AND lag(gap) OVER ({SYMBOL_MINUTE_WINDOW}) >= 0 THEN 'SELL' END AS signal,
           close, ma_7, ma_25
    FROM gaps QUALIFY place >= 25 AND signal IS NOT NULL)"""

NOT_BLANK = r"regexp_matches(raw_line, '[^ \t]')"


def parse_json_sql(table: str, json_col: str, long_keys: bool) -> str:
    """Build DuckDB SQL that parses `json_col`, adding `payload` and its typed fields to each row."""

    def extract_field(short_key: str, long_key: str) -> str:
        keys = (short_key, long_key) if long_keys else (short_key,)
        return f"coalesce({', '.join(f'''payload ->> '{key}' ''' for key in keys)})"

    def parse_bigint(expr: str) -> str:
        return rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS BIGINT), NULL)"

    def parse_double(expr: str) -> str:
        cast_expr = f"try_cast({expr} AS DOUBLE)"
        is_decimal = (
            rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        )
        return f"if({is_decimal} AND isfinite({cast_expr}), {cast_expr}, NULL)"

    return f"""(
        SELECT *, payload ->> 'e' AS event, {extract_field("s", "symbol")} AS symbol,
               {parse_bigint(extract_field("t", "trade_id"))} AS trade_id,
               {parse_double(extract_field("p", "price"))} AS price, {parse_double(extract_field("q", "quantity"))} AS quantity,
               {parse_bigint(extract_field("T", "trade_time"))} AS trade_time,
               CASE {extract_field("m", "is_buyer_maker")} WHEN 'true' THEN true WHEN 'false' THEN false
               END AS is_buyer_maker
        FROM (SELECT *, coalesce(json_type(outermost -> 'data') = 'OBJECT', false) AS enveloped,
                     if(enveloped, (outermost -> 'data'), outermost) AS payload
              FROM (SELECT *, if(json_type(try_cast({json_col} AS JSON)) = 'OBJECT',
                                 try_cast({json_col} AS JSON), NULL) AS outermost FROM {table})))"""


def select_ticks_sql(table: str, json_col: str) -> str:
    """Build DuckDB SQL that parses ticks from a table, skipping blank lines and non-trade events."""
    return f"""(
        SELECT *, price * quantity AS notional,
               epoch_ms(if(trade_time BETWEEN 0 AND 253402300799999, trade_time, NULL)) AS trade_ts,
               coalesce(price > 0 AND quantity > 0 AND symbol IS NOT NULL, false) AS is_valid
        FROM {parse_json_sql(table, json_col, long_keys=True)}
        WHERE {NOT_BLANK.replace("raw_line", json_col)} AND coalesce(event, 'trade') = 'trade')"""


LANDED_TICKS_CTE = f"ticks AS {select_ticks_sql('landing_lines', 'raw_line')}"

LANDED_TRADES_CTE = f"""{LANDED_TICKS_CTE}, trades AS (
    SELECT *, date_trunc('minute', trade_ts) AS minute
    FROM ticks WHERE is_valid AND trade_ts IS NOT NULL)"""

FEED_TRADES_CTE = f"""feed AS (
    SELECT * FROM {parse_json_sql("feed_messages", "raw_message", long_keys=False)}
    WHERE event = 'trade')"""

FIELD_TYPES_CTE = f"""keys AS (
    SELECT file_name, outermost, unnest(list_distinct(json_keys(outermost))) AS field_name
    FROM {parse_json_sql("landing_lines", "raw_line", long_keys=True)}
), kinds AS (
    SELECT file_name, field_name, json_extract(outermost, '/' || field_name) AS content,
           CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT')
                THEN if(try_cast(content::VARCHAR AS BIGINT) IS NULL, 'double', 'long')
                WHEN json_type(content) = 'OBJECT' THEN 'struct'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                ELSE nullif(lower(json_type(content)), 'null') END AS kind
    FROM keys)"""

NARROWEST_TYPE = """CASE WHEN min(kind) = max(kind) THEN min(kind)
    WHEN bool_and(kind IN ('long', 'double')) THEN 'double' ELSE 'string' END"""
