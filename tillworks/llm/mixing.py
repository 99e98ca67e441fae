"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block j (zero-based) of a source with share w is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the
released block with the earliest deadline. No deadline is missed, so after t slots each source's
block count differs from t * w by less than one.

Tasks schedule slot ranges independently. The blocks pending at the start of a range are derived
from the preceding backlog: the number of blocks released before a slot minus the slots elapsed.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.frames import deduplicate_by_id, unique_column_name
from tillworks.session import task_count
from tillworks.sources.scratch import materialize

BLOCK_SIZE = 4
MAX_PERIOD = 200_000
SLICES_PER_TASK = 4
RESULT_COLUMNS = ("weight", "epoch", "block", "release", "deadline", "slot", "position")
SCHEDULE_COLUMNS = ("number", "block", "release", "deadline", "slot")


def pfair_schedule(shares: Sequence[int]) -> np.ndarray:
    """Return the source index for each slot of one period, giving source i ``shares[i]`` slots.

    Deadline ties go to the lower index. All lags are 0 at the end, so the schedule repeats.
    """
    return schedule_range(shares, 0, sum(shares), [])[0]


def schedule_range(
    shares: Sequence[int], start: int, end: int, minima: list[tuple]
) -> np.ndarray:
    """Schedule slots ``[start, end)``, returning one array row per field of ``SCHEDULE_COLUMNS``.

    ``minima`` is the result of ``find_backlog_minima`` from 0 to ``start``.
    """
    period = sum(shares)
    block_counts = _count_blocks_before(shares, start, minima)
    release_heap = sorted(
        (block_counts[i] * period // share, i)
        for i, share in enumerate(shares)
        if share
    )
    ready_heap = []
    schedule = np.empty((len(SCHEDULE_COLUMNS), end - start), np.int64)
    for slot in range(start, end):
        while release_heap and release_heap[0][0] <= slot:
            release, source = heapq.heappop(release_heap)
            deadline = _ceil_div((block_counts[source] + 1) * period, shares[source])
            heapq.heappush(ready_heap, (deadline, source, release))
        deadline, source, release = heapq.heappop(ready_heap)
        schedule[:, slot - start] = (
            source,
            block_counts[source],
            release,
            deadline,
            slot,
        )
        block_counts[source] += 1
        heapq.heappush(
            release_heap, (block_counts[source] * period // shares[source], source)
        )
    return schedule


def find_backlog_minima(shares: Sequence[int], start: int, end: int) -> list[tuple]:
    """Return the strict suffix minima of the backlog over ``(start, end]`` as (slot, backlog)."""
    period = sum(shares)
    releases = [
        block * period // share - start
        for share in shares
        for block in range(
            _ceil_div(start * share, period), _ceil_div(end * share, period)
        )
    ]
    initial_backlog = sum(_ceil_div(start * share, period) for share in shares) - start
    deltas = np.bincount(np.array(releases, np.int64), minlength=end - start) - 1
    return _suffix_minima(
        enumerate((initial_backlog + deltas.cumsum()).tolist(), start + 1)
    )


def _suffix_minima(backlogs: Iterable[tuple]) -> list[tuple]:
    minima = []
    for slot, backlog in backlogs:
        while minima and minima[-1][1] >= backlog:
            minima.pop()
        minima.append((slot, backlog))
    return minima


def _count_blocks_before(
    shares: Sequence[int], start: int, minima: list[tuple]
) -> list[int]:
    """Count the blocks scheduled for each source before slot ``start``.

    This includes every block already due, plus at most one that is released but not yet due. The
    backlog at a slot bounds how many blocks released before it can still be pending, and the
    pending blocks are those with the latest deadlines.
    """
    period = sum(shares)
    block_counts = [start * share // period for share in shares]
    ready_heap = []
    unresolved = [i for i, share in enumerate(shares) if start * share % period]
    releases = sorted(
        ((block_counts[i] * period // shares[i], i) for i in unresolved), reverse=True
    )
    for slot, backlog in minima:
        while releases and releases[-1][0] < slot:
            source = releases.pop()[1]
            deadline = _ceil_div((block_counts[source] + 1) * period, shares[source])
            heapq.heappush(ready_heap, (deadline, source))
        while len(ready_heap) > backlog:
            block_counts[heapq.heappop(ready_heap)[1]] += 1
    return block_counts


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integer slot counts with exactly the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*[(weight / total).denominator for weight in exact_weights])
    return [int(weight / total * period) for weight in exact_weights]


def sqrt_sampling_targets(block_counts: Mapping[str, int]) -> dict[str, int]:
    """Compute target block counts for square-root sampling without replacement.

    Sources larger than the mean size are downsampled towards it.
    """
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        name: min(size, math.ceil(math.sqrt(size * mean)))
        for name, size in block_counts.items()
    }


def pfair_mix(
    docs_df: DataFrame,
    weights: Mapping[str, float] | None = None,
    slots: int | None = None,
    max_epochs: int = 1,
    size: str | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    max_period: int = MAX_PERIOD,
) -> DataFrame:
    """Assign each document a ``position`` in a mix that keeps each ``source`` at its target weight.

    Also adds the ``block`` of ``block_size`` documents, its ``release``, ``deadline`` and ``slot``,
    and the ``epoch``. All of these are null for unused documents. The source's target share is
    added as ``weight``.

    ``weights`` are relative document shares on any scale; sources without a weight are not used.
    They default to ``sqrt_sampling_targets``. The mix has ``slots`` blocks, by default as many as
    can be filled without using any source more than ``max_epochs`` times; a document gets one row
    per use. Once a source is exhausted its positions stay empty, including the remainder of its
    last block. Weights are not rounded. ``max_period`` caps the slots a task schedules at once and
    does not affect the result; more than ``max_period`` sources raises ``ValueError``.

    If ``size`` names a column, such as a token count, then weights, blocks and positions use that
    unit instead. A document belongs to the block in which it starts and has a minimum size of 1.

    A null source is treated as ''. Texts are not read. Rows with a null id are dropped, rows are
    deduplicated by id (see ``deduplicate_by_id``), existing result columns are overwritten, and
    empty input gives empty output. The result does not depend on the input partitioning.
    """
    if min(block_size, max_epochs) < 1 or any(
        weight < 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "block_size and max_epochs must be positive, and no weight negative"
        )
    docs_df = deduplicate_by_id(docs_df.drop(*RESULT_COLUMNS), content="source")
    source = coalesce(col("source").cast("string"), lit(""))
    doc_size = greatest(col(size).cast("long"), lit(1)) if size else lit(1)
    source_sizes = dict(
        docs_df.groupBy(source).agg(F.sum(doc_size)).take(max_period + 1)
    )
    if len(source_sizes) > max_period:
        raise ValueError(f"there are more sources than max_period, {max_period}")
    block_counts = {
        name: -(-total * max_epochs // block_size)
        for name, total in source_sizes.items()
    }
    if weights is None:
        weights = sqrt_sampling_targets(block_counts)
        slots = sum(weights.values()) if slots is None else slots
    names = sorted(name for name in source_sizes if weights.get(name, 0) > 0)
    shares = to_integer_shares([weights[name] for name in names])
    period = sum(shares)
    available_blocks = [block_counts[name] for name in names]
    sources = list(zip(shares, available_blocks, strict=True))
    # A source is exhausted no later than the deadline of its first missing block.
    exhaustion_slot = min(
        (_ceil_div((num_blocks + 1) * period, share) for share, num_blocks in sources),
        default=0,
    )
    horizon = max(exhaustion_slot if slots is None else slots, 0)
    schedule_length = min(period, horizon)
    schedule_df = _build_schedule_df(docs_df, shares, schedule_length, max_period)

    offset_col, lookup_col, schedule_col = (
        unique_column_name(docs_df, name) for name in ("rank", "plan", "turn")
    )
    source_lookup = {
        "source": pa.array(names, pa.string()),
        "number": np.arange(len(names)),
        "weight": np.array([share / period for share in shares]),
        # Blocks before a source's schedule repeats. Capped because a share may exceed 64 bits.
        "cycle": np.array(
            [min(share, num_blocks + 1) for share, num_blocks in sources], np.int64
        ),
        "size": np.array([source_sizes[name] for name in names], np.int64),
        "blocks": np.array(available_blocks, np.int64),
    }
    source_lookup = _broadcast_source_lookup(docs_df, lookup_col, source_lookup)
    schedule_df = schedule_df.select(struct("*").alias(schedule_col))
    cycle = col(lookup_col)["cycle"]
    total = col(lookup_col)["size"]
    block = col("block")
    source_offset = col("epoch") * total + col(offset_col)
    join_condition = [
        col(lookup_col)["number"] == col(schedule_col)["number"],
        coalesce(block % cycle, block) == col(schedule_col)["block"],
    ]
    # Cap the repeat count to avoid overflow; repeats beyond the horizon are never used.
    slot_offset = (
        least(
            _integer_divide(block, cycle),
            lit(_ceil_div(horizon, max(schedule_length, 1))),
        )
        * schedule_length
    )
    slot = slot_offset + col(schedule_col)["slot"]
    if slots is None:
        first_missing_df = source_lookup.withColumn(
            "block", col(lookup_col)["blocks"]
        ).join(schedule_df, join_condition)
        slots = first_missing_df.agg(zeroifnull(F.min(slot))).first()[0]
    scheduled_docs_df = (
        _with_source_offsets(docs_df, source, doc_size, seed, offset_col)
        .join(source_lookup, source == col(lookup_col)["source"], "left")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("block", _integer_divide(source_offset, lit(block_size)))
        .join(schedule_df, join_condition, "left")
    )
    result_exprs = {
        "epoch": col("epoch"),
        "block": block,
        "release": slot_offset + col(schedule_col)["release"],
        "deadline": slot_offset + col(schedule_col)["deadline"],
        "slot": slot,
        "position": slot * block_size + source_offset % block_size,
    }
    return (
        scheduled_docs_df.where((slot < slots) | (col("epoch") == 0))
        .withColumn("weight", col(lookup_col)["weight"])
        .withColumns(
            {name: when(slot < slots, value) for name, value in result_exprs.items()}
        )
        .drop(offset_col, lookup_col, schedule_col)
    )


def _build_schedule_df(
    docs_df: DataFrame, shares: Sequence[int], num_slots: int, max_range_size: int
) -> DataFrame:
    """Return the first ``num_slots`` slots of the schedule, with columns ``SCHEDULE_COLUMNS``."""
    spark = docs_df.sparkSession
    num_tasks = task_count(docs_df.sparkSession)
    step = max(min(_ceil_div(num_slots, num_tasks), max_range_size), len(shares), 1)
    starts_df = spark.range(
        0, num_slots, step, max(min(_ceil_div(num_slots, step), num_tasks), 1)
    )

    def iter_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for batch in batches:
            yield from (
                (start, min(start + step, num_slots))
                for start in batch["id"].to_pylist()
            )

    def find_range_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start, end in iter_ranges(batches):
            yield pa.record_batch(
                {"start": [start], "lows": [find_backlog_minima(shares, start, end)]}
            )

    minima_by_start = {0: []}
    minima_df = starts_df.mapInArrow(
        find_range_minima, "start long, lows array<array<long>>"
    )
    for start, range_minima in sorted(minima_df.collect()):
        minima_by_start[start + step] = _suffix_minima(
            [*minima_by_start[start], *range_minima]
        )

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start, end in iter_ranges(batches):
            yield pa.record_batch(
                list(schedule_range(shares, start, end, minima_by_start[start])),
                list(SCHEDULE_COLUMNS),
            )

    schema = ", ".join(f"{name} long" for name in SCHEDULE_COLUMNS)
    return materialize(starts_df.mapInArrow(schedule_partition, schema), "turns")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _broadcast_source_lookup(
    docs_df: DataFrame, struct_col: str, fields: Mapping[str, Sequence]
) -> DataFrame:
    """Build a broadcast lookup table with one row per source and a single struct column."""
    lookup_df = docs_df.sparkSession.createDataFrame(pa.table(fields))
    return broadcast(lookup_df.select(struct("*").alias(struct_col)))


def _with_source_offsets(
    docs_df: DataFrame, source: Column, doc_size: Column, seed: int, offset_col: str
) -> DataFrame:
    """Add the cumulative size of the preceding documents in each source, ordered by id hash.

    The hash's leading bits split every source, however large, into evenly sized slices that are
    summed independently. A slice's offset is the total size of the preceding slices.
    """
    slice_bits = (SLICES_PER_TASK * task_count(docs_df.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "doc_id")
    slice_col = unique_column_name(docs_df, "slice")
    slice_offset_col = unique_column_name(docs_df, "before")
    slice_key = struct(
        source.alias("source"), shiftright(sort_key, 64 - slice_bits).alias("number")
    )
    sliced_df = docs_df.withColumn(slice_col, slice_key)
    source_window = Window.partitionBy(f"{slice_col}.source").orderBy(
        f"{slice_col}.number"
    )
    slice_offset = F.sum("units").over(source_window) - col("units")
    offsets_df = sliced_df.groupBy(slice_col).agg(F.sum(doc_size).alias("units"))
    offsets_df = offsets_df.select(slice_col, slice_offset.alias(slice_offset_col))
    slice_window = Window.partitionBy(slice_col).orderBy(sort_key, "doc_id")
    local_offset = (
        F.sum(doc_size).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        - doc_size
    )
    result_df = sliced_df.join(offsets_df, slice_col).withColumn(
        offset_col, col(slice_offset_col) + local_offset
    )
    return result_df.drop(slice_col, slice_offset_col)
