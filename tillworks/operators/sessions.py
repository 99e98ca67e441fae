"""Sessionization and sliding-window event counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, when, xxhash64

from tillworks.functions.dates import time_bucket
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ordered import OrderedRows, total
from tillworks.sources.scratch import materialize

# Sort order for timeline entries with equal timestamps; it makes both window bounds inclusive.
_ENTER, _READ, _LEAVE = range(3)


def _session_slots(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per key and non-empty time bucket of length ``gap``, with its session start.

    A session boundary cannot fall between events in the same bucket, so the window processes one
    row per bucket, however many events the key has.
    """
    buckets = events.groupBy(*keys, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    is_same_session = col("earliest") - lag("latest").over(window) <= lit(gap)
    with_starts = buckets.withColumn(
        "opened", when(is_same_session, None).otherwise(col("earliest"))
    )
    return with_starts.withColumn("session_start", F.max("opened").over(window))


def session_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return the start and end of each session: a run of a key's events at most ``gap`` apart."""
    buckets = _session_slots(events, keys, time_col, gap)
    return buckets.groupBy(*keys, "session_start").agg(
        F.max("latest").alias("session_end")
    )


def with_session_start(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to each event. Keys must not be null."""
    buckets = _session_slots(events, keys, time_col, gap).select(
        *keys, "slot", "session_start"
    )
    bucketed_events = events.withColumn("slot", time_bucket(time_col, gap))
    return lookup_join(bucketed_events, buckets, [*keys, "slot"], "inner").drop("slot")


def count_nearby(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    member_col: str,
    radius: timedelta,
) -> DataFrame:
    """Count the events and distinct members within ``radius`` of each event, per key.

    Adds ``nearby_events`` and ``nearby_members``; both include the event itself. A sweep line
    avoids a self-join: an event is active from ``radius`` before it to ``radius`` after it, a
    member is active over the merged intervals of their events, and running totals are read at
    each event.
    """

    def explode_boundaries(start_col: str, end_col: str, delta_col: str) -> Column:
        def build_boundary(timestamp: Column, phase: int, delta: int) -> Column:
            return struct(
                timestamp.alias("at"),
                lit(phase).alias("phase"),
                lit(delta).alias(delta_col),
            )

        start = col(start_col) - lit(radius)
        end = col(end_col) + lit(radius)
        return inline(
            array(build_boundary(start, _ENTER, 1), build_boundary(end, _LEAVE, -1))
        )

    member_sessions = session_spans(events, [*keys, member_col], time_col, 2 * radius)
    tiebreaker = xxhash64(*events.columns).alias("tie")
    timeline = union_all(
        [
            events.select(
                *keys, tiebreaker, explode_boundaries(time_col, time_col, "event_step")
            ),
            member_sessions.select(
                *keys,
                xxhash64(member_col).alias("tie"),
                explode_boundaries("session_start", "session_end", "member_step"),
            ),
            events.select(
                *keys,
                tiebreaker,
                col(time_col).alias("at"),
                lit(_READ).alias("phase"),
                struct(*events.columns).alias("event"),
            ),
        ]
    )
    ordered = OrderedRows.of(
        materialize(timeline, "timeline"), keys, ["at", "phase", "tie"]
    )
    running_totals = ordered.through(
        nearby_events=total(col("event_step")), nearby_members=total(col("member_step"))
    )
    event_rows = running_totals.rows.where(col("event").isNotNull())
    return event_rows.select("event.*", "nearby_events", "nearby_members")
