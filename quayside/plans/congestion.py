"""Measure port congestion: the number of ships waiting and at berth when each call arrives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from quayside.operators.dedup import first_per_key
from quayside.operators.joins import lookup_join
from quayside.operators.numbering import running_total
from quayside.schema import CALL_ID, PORT, YEAR
from quayside.sources.scratch import materialize

ARRIVAL = "arrival_epoch_s"
_WAIT = "t_espera_atracacao"

# Start and end columns of the interval a call spends in each state.
_STATE_INTERVALS = {
    "n_waiting": (ARRIVAL, "berthing"),
    "n_berthed": ("berthing", "departure"),
}

# Each port's running total is computed in buckets of this length. Extreme timestamps are clamped to the edge buckets.
_TIME_BUCKET_SECONDS = 14 * 86_400
_MAX_TIME_BUCKET = 1_000_000


def compute_congestion_at_arrival(calls: DataFrame) -> DataFrame:
    """Count the other calls waiting and berthed at the same port when each call arrives.

    Returns one row per call id, from its latest delivery. A call is waiting from arrival to berthing, and
    berthed until departure. Intervals are half-open, [start, end), and empty if either bound is null.
    The counts are null if the port or arrival time is missing.

    A sweep line avoids a self-join: each interval emits +1 at its start and -1 at its end, and the port's
    running total is evaluated at each arrival.
    """
    berthing = col("ts_atrac_epoch_s")
    call_times = materialize(
        first_per_key(calls, [CALL_ID], [desc(YEAR)]).select(
            CALL_ID,
            YEAR,
            PORT,
            (berthing - _hours_to_seconds(_WAIT)).alias(ARRIVAL),
            _WAIT,
            berthing.alias("berthing"),
            (berthing + _hours_to_seconds("t_atracado")).alias("departure"),
        )
    )
    counts_excluding_self = {
        state: col(state)
        - when((col(start) <= col(ARRIVAL)) & (col(ARRIVAL) < col(end)), 1).otherwise(0)
        for state, (start, end) in _STATE_INTERVALS.items()
    }
    joined = lookup_join(
        call_times,
        materialize(_compute_occupancy(call_times)),
        [PORT, ARRIVAL],
        spread_by=[CALL_ID],
    )
    return joined.withColumns(counts_excluding_self).select(
        CALL_ID, YEAR, PORT, ARRIVAL, _WAIT, *_STATE_INTERVALS
    )


def _hours_to_seconds(hours_col: str) -> Column:
    return when(col(hours_col) >= 0, F.round(col(hours_col) * 3600))


def _compute_occupancy(call_times: DataFrame) -> DataFrame:
    """Count the calls in each state for every port and arrival time."""

    def make_event(state: str, time_col: str, delta: Column) -> Column:
        fields = {
            "state": lit(state),
            "time": col(time_col),
            "change": delta,
            "is_arrival": lit(time_col == ARRIVAL),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    events = []
    for state, (start, end) in _STATE_INTERVALS.items():
        delta = when(col(start) < col(end), 1).otherwise(0)
        events += [
            make_event(state, start, delta),
            make_event(state, end, -delta),
            make_event(state, ARRIVAL, lit(0)),
        ]
    changes = (
        call_times.select(PORT, inline(array(*events)))
        .dropna()
        .groupBy(PORT, "state", "time")
        .agg(F.sum("change").alias("change"), bool_or("is_arrival").alias("is_arrival"))
    )
    time_bucket = floor(
        least(
            greatest(col("time") / _TIME_BUCKET_SECONDS, lit(0)), lit(_MAX_TIME_BUCKET)
        )
    )
    return (
        running_total(changes, col("change"), time_bucket, ["time"], [PORT, "state"])
        .filter("is_arrival")
        .groupBy(PORT, col("time").alias(ARRIVAL))
        .agg(
            *(
                F.max(when(col("state") == state, col("running"))).alias(state)
                for state in _STATE_INTERVALS
            )
        )
    )
