"""As-of join: match each row to the nearest preceding or following event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillworks.operators.joins import union_all
from tillworks.operators.ordered import OrderedRows, nearest_non_null


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    event_id_col: str,
    forward: bool = False,
) -> DataFrame:
    """Left-join each probe row to the latest event with the same key at or before its time.

    Ties are broken by the highest ``event_id_col``. With ``forward``, match the earliest event at
    or after the probe, and the lowest id. Probes and events are unioned into one ordered sequence
    and scanned once, which avoids generating every candidate probe-event pair.
    """
    event_cols = [column for column in events.columns if column not in join_keys]
    probe_cols = [column for column in probes.columns if column not in join_keys]
    merged = union_all(
        [
            probes.select(
                *join_keys,
                col(probe_time_col).alias("time"),
                lit(not forward).alias("goes_second"),
                xxhash64(*probe_cols).alias("tie"),
                struct(*probe_cols).alias("probe"),
            ),
            events.dropna(subset=list(join_keys)).select(
                *join_keys,
                col(event_time_col).alias("time"),
                lit(forward).alias("goes_second"),
                col(event_id_col).alias("tie"),
                struct(*event_cols).alias("event"),
            ),
        ]
    )
    ordered = OrderedRows.of(merged, join_keys, ["time", "goes_second", "tie"])
    scan = ordered.after if forward else ordered.before
    matched = scan(match=nearest_non_null(col("event"))).rows.where(
        col("probe").isNotNull()
    )
    return matched.select(*join_keys, "probe.*", "match.*").select(
        *probes.columns, *event_cols
    )
