"""Pure-Python reference implementations of the core definitions, used to verify the Spark jobs."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

from tests.builders import Tick
from tickloom.functions.clock import MAX_EPOCH_MILLIS, MINUTE


class Candle(NamedTuple):
    symbol: str
    minute: int
    open: float
    high: float
    low: float
    close: float
    volume: float
    notional: float
    trade_count: int


def group_by(items: Iterable, key: Callable[..., Hashable]) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_by_symbol(items: Iterable) -> dict[str, list]:
    return group_by(items, lambda item: item.symbol)


def get_trade_minute(trade: Tick) -> int:
    return trade.trade_time - trade.trade_time % MINUTE


def get_valid_trades(ticks: Iterable[Tick]) -> list[Tick]:
    """Return the valid ticks sorted by trade time, trade id (nulls first) and price."""
    valid_ticks = [
        t
        for t in ticks
        if None not in (t.symbol, t.price, t.quantity, t.trade_time)
        and 0 < t.price < math.inf
        and 0 < t.quantity < math.inf
        and 0 <= t.trade_time <= MAX_EPOCH_MILLIS
    ]
    return sorted(
        valid_ticks,
        key=lambda t: (t.trade_time, t.trade_id is not None, t.trade_id, t.price),
    )


def compute_candles(ticks: Iterable[Tick]) -> list[Candle]:
    """Aggregate valid ticks into one-minute candles per symbol, in time order."""
    return [
        Candle(
            symbol,
            minute,
            open=trades[0].price,
            high=max(t.price for t in trades),
            low=min(t.price for t in trades),
            close=trades[-1].price,
            volume=sum(t.quantity for t in trades),
            notional=sum(t.price * t.quantity for t in trades),
            trade_count=len(trades),
        )
        for (symbol, minute), trades in group_by(
            get_valid_trades(ticks), lambda t: (t.symbol, get_trade_minute(t))
        ).items()
    ]


def compute_log_returns(ticks: Iterable[Tick]) -> dict[str, dict[int, float]]:
    """Compute each symbol's log returns, keyed by minute in time order."""
    returns_by_symbol = defaultdict(dict)
    for symbol, candles in group_by_symbol(compute_candles(ticks)).items():
        for previous, current in zip(candles, candles[1:]):
            log_return = math.log(current.close / previous.close)
            if current.minute - previous.minute == MINUTE and abs(log_return) <= 0.1:
                returns_by_symbol[symbol][current.minute] = log_return
    return dict(returns_by_symbol)
