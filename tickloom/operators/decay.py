"""Exponentially decaying states over a series, computed in parallel across days.

The recurrence is linear, so each day can be reduced to its contribution to the end-of-day state.
Decaying those contributions by the number of subsequent rows gives each day's opening state,
matching a sequential scan of the symbol's full history.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    lag,
    lit,
    min_by,
    struct,
    when,
    zip_with,
)

from tickloom.operators.series import (
    SYMBOL_DAY,
    cross_day_window,
    intraday_window,
    position,
    position_from_end,
    cumulative_window,
    trailing_window,
)

_LOG_SMALLEST_DOUBLE = math.log(math.ulp(0.0))

# Below this decay factor, one day's weights span too many orders of magnitude for a double.
_FAST_DECAY = 0.65
_NEGLIGIBLE_WEIGHT = 1e-40


@dataclass(frozen=True, eq=False)
class Decay:
    """A linear recurrence that updates its state to `factor * state + inflow` on each row.

    The state is seeded with `initial`, evaluated on the symbol's first row.
    """

    factor: float
    inflow: Column
    initial: Column | None = None

    @property
    def memory(self) -> int:
        """Number of rows after which an inflow's weight underflows to zero as a double."""
        return (
            math.ceil(_LOG_SMALLEST_DOUBLE / math.log(self.factor))
            if self.factor
            else 0
        )


def with_decayed_states(series: DataFrame, states: Mapping[str, Decay]) -> DataFrame:
    """Add one column per named state, holding its value after each row."""
    if any(not 0 <= state.factor < 1 for state in states.values()):
        raise ValueError("decay factors must be at least 0 and below 1")

    def compute_state(opening_state: Column, state: Decay) -> Column:
        weight = F.pow(state.factor, "step")
        if state.factor < _FAST_DECAY:
            decayed_sum = _recent_decayed_sum(state)
        else:
            decayed_sum = weight * F.sum(state.inflow / weight).over(
                cumulative_window(intraday_window())
            )
        # Apply the first step as a delta so that a steady state is preserved exactly.
        first_step = opening_state + (state.inflow - (1 - state.factor) * opening_state)
        later_steps = weight * state.factor * opening_state + decayed_sum
        return when(col("step") == 0, first_step).otherwise(later_steps)

    series = series.repartition(*SYMBOL_DAY)
    # An inner join would add a filter to one side only, preventing shuffle exchange reuse.
    return (
        series.join(opening_states(series, states), SYMBOL_DAY, "left")
        .withColumn("step", position() - 1)
        .withColumns(
            {name: compute_state(col(name), state) for name, state in states.items()}
        )
        .drop("step")
    )


def opening_states(series: DataFrame, states: Mapping[str, Decay]) -> DataFrame:
    """Compute the value of each named state at the start of each symbol-day."""
    contributions = [
        F.sum(state.inflow * F.pow(state.factor, "age")) for state in states.values()
    ]
    initial_values = [
        lit(0.0) if state.initial is None else min_by(state.initial, "minute")
        for state in states.values()
    ]
    daily_totals = (
        series.withColumn("age", position_from_end() - 1)
        .groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("row_count"),
            array(*contributions).alias("leftovers"),
            array(*initial_values).alias("initials"),
        )
        .withColumns(
            {
                "seen": F.sum("row_count").over(cross_day_window()),
                "initials": first("initials").over(cross_day_window()),
            }
        )
    )
    factors = lit([float(state.factor) for state in states.values()])
    symbol_window = Window.partitionBy("symbol").orderBy("seen")
    lookback_window = symbol_window.rangeBetween(
        -max(state.memory for state in states.values()), 0
    )

    def apply_decay(values: Column, num_rows: Column) -> Column:
        return zip_with(
            values, factors, lambda value, factor: value * F.pow(factor, num_rows)
        )

    def accumulate_day(acc: Column, day: Column) -> Column:
        decayed_values = apply_decay(day["leftovers"], col("seen") - day["seen"])
        return zip_with(acc, decayed_values, lambda total, value: total + value)

    recent_days = collect_list(struct("seen", "leftovers")).over(lookback_window)
    return (
        daily_totals.withColumn("recent", recent_days)
        .withColumn(
            "closing",
            aggregate(
                "recent", apply_decay(col("initials"), col("seen")), accumulate_day
            ),
        )
        .withColumn("opening", coalesce(lag("closing").over(symbol_window), "initials"))
        .select(
            *SYMBOL_DAY,
            *(get("opening", i).alias(name) for i, name in enumerate(states))
        )
    )


def _recent_decayed_sum(state: Decay) -> Column:
    """Sum a day's decayed inflows when weights become negligible within a few hundred rows."""
    window_size = (
        math.ceil(math.log(_NEGLIGIBLE_WEIGHT, state.factor)) if state.factor else 1
    )
    inflows = collect_list(state.inflow).over(trailing_window(window_size))
    return aggregate(inflows, lit(0.0), lambda acc, inflow: state.factor * acc + inflow)
