"""Streaming sessionization of customer searches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillworks.functions.text import folded
from tillworks.operators.joins import union_all
from tillworks.operators.sessions import with_session_start
from tillworks.sources.keyed import KeyedTable, append
from tillworks.sources.scratch import materialize
from tillworks.sources.store import DraftRelease
from tillworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamRunner,
    Pace,
    deduplicate_stream,
)

SEARCHES = "searches"
SESSIONS = KeyedTable("search_sessions", ["customer_id", "session_start"])


def _sessionize(searches: DataFrame, gap: timedelta) -> DataFrame:
    sessionized_df = with_session_start(searches, ["customer_id"], "requested_ts", gap)
    return sessionized_df.groupBy(*SESSIONS.key).agg(
        F.max("requested_ts").alias("session_end"),
        count("*").alias("search_count"),
        count_distinct("term").alias("distinct_terms"),
    )


def _compute_time_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    spans = df.groupBy("customer_id").agg(
        F.min(start_col).alias("since"), F.max(end_col).alias("until")
    )
    return materialize(spans, "spans")


def _merge_sessions(
    release: DraftRelease, new_searches: DataFrame, gap: timedelta
) -> None:
    """Recompute and upsert the sessions within ``gap`` of each customer's new search time range."""
    customer_sessions = SESSIONS.read(
        release, among=new_searches.select("customer_id").distinct()
    )
    affected_sessions = customer_sessions.join(
        _compute_time_spans(new_searches, "requested_ts", "requested_ts"), "customer_id"
    ).where(
        (col("session_end") >= col("since") - lit(gap))
        & (col("session_start") <= col("until") + lit(gap))
    )
    affected_sessions = materialize(
        affected_sessions.select(*customer_sessions.columns), "reached_sessions"
    )
    # A single lower bound for all customers lets the scan skip files of older searches.
    earliest_start = affected_sessions.agg(F.min("session_start")).scalar()
    recent_searches = release[SEARCHES].where(col("requested_ts") >= earliest_start)
    affected_searches = recent_searches.join(
        _compute_time_spans(affected_sessions, "session_start", "session_end"),
        "customer_id",
    )
    affected_searches = affected_searches.where(
        col("requested_ts").between(col("since"), col("until"))
    )
    sessions = materialize(
        _sessionize(union_all([new_searches, affected_searches]), gap), "sessions"
    )
    # A session that now starts earlier has a new key, so delete its old one.
    superseded_sessions = affected_sessions.join(
        sessions, list(SESSIONS.key), "left_anti"
    )
    SESSIONS.upsert(release, sessions, withdrawn=superseded_sessions)


def stream_search_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each customer's searches into ``search_sessions`` as they arrive.

    An inactivity gap longer than ``gap_minutes`` starts a new session. Sessions are never
    finalized: a late search can extend one session or merge two.
    """
    gap = timedelta(minutes=gap_minutes)
    runner = StreamRunner(spark, source, target, pace)
    requests = runner.feed("service_requests").dropna(subset="customer_id")
    searches = requests.where(col("request_type") == "search").select(
        "request_id", "customer_id", "requested_ts", folded("search_term").alias("term")
    )

    def process_batch(release: DraftRelease, new_searches: DataFrame) -> None:
        if SEARCHES in release:
            _merge_sessions(release, new_searches, gap)
        else:
            SESSIONS.upsert(release, _sessionize(new_searches, gap))
        append(release, SEARCHES, new_searches)

    return SESSIONS.read(runner.follow(deduplicate_stream(searches), process_batch))
