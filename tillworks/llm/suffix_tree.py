"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Symbols are words and an end-of-text marker. A context (the words preceding a symbol) is tested if
it meets a minimum count, and retained if its next-symbol distribution diverges from that of its
parent, the context one word shorter. Each symbol is scored using its longest retained context.

Contexts and their next-symbol counts grow with the corpus, so they are stored in sharded tables.
Only hot contexts are sent to every task, which avoids the skew of routing every occurrence of a
common word to one shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tillworks.llm import branches
from tillworks.llm.arrays import to_list_array, counts_to_offsets, iter_text_blocks
from tillworks.llm.contexts import (
    END_SYMBOL,
    ROOT,
    Contexts,
    VectorizedHashTable,
    sort_by_symbol,
    merge_counts,
    encode_symbols,
)
from tillworks.llm.frames import (
    deduplicate_by_id,
    materialize_and_release,
    releasing_shuffles,
)
from tillworks.llm.lookups import (
    RESPONSE_SCHEMA,
    REQUEST_TAG_SCHEMA,
    REFERENCE_BYTES,
    build_responses,
    deduplicate_requests,
    sum_by_document,
    build_request_batches,
)
from tillworks.llm.packets import PACKET_SCHEMA, pack, unpack
from tillworks.llm.positions import (
    MAX_CODEBOOK_WORDS,
    POSITIONS_SCHEMA,
    Codebook,
    pack_positions,
    position_dtype,
    unpack_positions,
)
from tillworks.operators.joins import lookup_join, repartition_for_fanout, union_all
from tillworks.session import task_count
from tillworks.sources.scratch import (
    materialize,
    rolling_table,
    new_scratch_path,
    scratch_scope,
)

TOKENS_PER_SHARD = 2_000_000
# Each count shard emits a sum per hot node, and needs this many tokens per sum to amortize the cost.
TOKENS_PER_NODE_SUM = 100
RECORD_BATCH_SIZE = 500_000
# Keep stored packets small because Spark reads several thousand rows of a file at a time.
STORED_RECORDS_PER_PACKET = 256
SHUFFLE_RECORDS_PER_PACKET = 2048
REQUEST_BYTES_PER_TASK = 32 << 20
BROADCAST_ENTRIES = 1_000_000
# Shuffle positions in multiple passes so that only part of the shuffle is on disk at once.
NUM_PASSES = 3
# Words below this share of all positions are too rare to be worth a code. Does not affect scores.
CODEBOOK_MIN_SHARE = 5e-7
COUNT_DTYPE = np.dtype([("node", "<i4"), ("symbol", "<i8"), ("count", "<i8")])
REQUEST_DTYPE = np.dtype([("node", "<i4"), ("symbol", "<i8")])
NODE_REQUEST_DTYPE = np.dtype([("node", "<i4"), ("symbol", "<i8"), ("asker", "<i4")])
NODE_RESPONSE_DTYPE = np.dtype(
    [("key", "<i8"), ("probability", "<f8"), ("left_out", "<f8")]
)
CONTEXT_DTYPE = np.dtype([("node", "<i4"), ("context", "<i8")])
SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
PAIRED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, other_shard int, other_packet binary"


class TreeSettings(NamedTuple):
    """Training settings for ``train_suffix_tree``."""

    max_depth: int = 4  # maximum context length in words
    hot_share: float = (
        1e-4  # share of positions at which a context is hot; does not affect scores
    )
    min_count: int = 10  # minimum occurrences required to test a context
    min_divergence: float = (
        0.02  # minimum gain over the parent context, in nats per symbol
    )
    discount: float = (
        0.9  # subtracted from each count and reallocated to the parent's distribution
    )


@dataclass(frozen=True)
class SuffixTree:
    """A trained model: hot nodes, their packed next-symbol counts, and packed branch data."""

    contexts: Contexts
    counts: DataFrame
    lifts: DataFrame  # symbols are compressed with the codebook
    branch_contexts: (
        DataFrame  # packets that only identify the contexts present in lifts
    )
    has_branches: np.ndarray  # indexed by hot node
    max_depth: int
    codebook: Broadcast

    @property
    def tokens(self) -> int:
        return int(self.contexts.totals[ROOT])


def train_suffix_tree(
    docs_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row.

    Contexts are tested by their Kullback-Leibler divergence from the parent. The estimate is
    leave-one-out, because a naive estimate is inflated over such a large vocabulary.

    Null text is treated as empty and contributes one end symbol. Duplicate rows are counted each
    time they occur. Empty input produces a tree with no observations.
    """
    if (
        not 0 < settings.discount < 1
        or settings.min_count < 2
        or settings.hot_share <= 0
    ):
        raise ValueError(
            "discount must be between 0 and 1, min_count above 1, hot_share above 0"
        )
    texts = docs_df.select("text")
    tokens, candidates = _find_hot_candidates(texts, settings)
    shard_counts = _choose_shard_counts(
        docs_df.sparkSession, tokens, len(candidates) + 1
    )
    contexts = Contexts.of(candidates, settings.discount, *shard_counts)
    counts = _count_symbols(texts, contexts)

    def compute_node_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, _, freqs in (unpack(batch, COUNT_DTYPE) for batch in batches):
            yield _sum_by_key("node", nodes, totals=freqs, kinds=np.ones(len(nodes)))

    node_totals_df = counts.mapInArrow(
        compute_node_totals, "node long, totals double, kinds double"
    )
    contexts = replace(contexts, **_sum_by_node(node_totals_df, contexts))
    meets_min_count = contexts.totals >= settings.min_count

    def compute_gains(
        nodes: np.ndarray, symbols: np.ndarray, freqs: np.ndarray
    ) -> pa.RecordBatch:
        idx = np.flatnonzero(meets_min_count[nodes] & (nodes != ROOT))
        probs = contexts.probabilities(
            VectorizedHashTable(nodes ^ symbols, freqs), nodes[idx], symbols[idx], True
        )
        depths = contexts.depths[nodes[idx]]
        entry_idx = np.arange(len(idx))
        ratios = probs[depths, entry_idx] / probs[depths - 1, entry_idx]
        return _sum_by_key("node", nodes[idx], gain=freqs[idx] * np.log(ratios))

    gain = _sum_by_node(
        _map_shards(counts, compute_gains, "node long, gain double"), contexts
    )["gain"]
    diverges = gain >= settings.min_divergence * contexts.totals

    def count_branch_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, _ in (unpack(batch, CONTEXT_DTYPE) for batch in batches):
            yield _sum_by_key("node", nodes, size=np.ones(len(nodes)))

    codebook = _broadcast_codebook(counts, tokens)
    lifts_df, branch_contexts_df = _train_branches(
        texts, contexts, counts, codebook, settings
    )
    branch_sizes_df = branch_contexts_df.mapInArrow(
        count_branch_contexts, "node long, size double"
    )
    has_branches = _sum_by_node(branch_sizes_df, contexts)["size"] > 0
    retained_contexts = contexts.pruned(meets_min_count & diverges | has_branches)
    return SuffixTree(
        retained_contexts,
        counts,
        lifts_df,
        branch_contexts_df,
        has_branches,
        settings.max_depth,
        codebook,
    )


def _choose_shard_counts(
    spark: SparkSession, tokens: int, nodes: int
) -> tuple[int, int]:
    """Return the number of shards for hot-node counts and the number of branch shards per pass."""
    min_shards = -(-tokens // TOKENS_PER_SHARD)
    num_tasks = task_count(spark)
    max_useful_shards = max(
        spark.sparkContext.defaultParallelism, tokens // (nodes * TOKENS_PER_NODE_SUM)
    )
    return max(min_shards, NUM_PASSES, min(num_tasks, max_useful_shards)), max(
        min_shards, num_tasks
    )


def _broadcast_codebook(counts: DataFrame, tokens: int) -> Broadcast:
    """Build and broadcast a ``Codebook`` of the most frequent symbols."""

    def filter_frequent_symbols(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes, symbols, freqs in (unpack(batch, COUNT_DTYPE) for batch in batches):
            idx = np.flatnonzero(
                (nodes == ROOT) & (freqs >= CODEBOOK_MIN_SHARE * tokens)
            )
            yield pa.record_batch([freqs[idx], symbols[idx]], ["count", "symbol"])

    frequent_df = counts.mapInArrow(filter_frequent_symbols, "count long, symbol long")
    top_symbols = (
        frequent_df.orderBy(desc("count"), "symbol").limit(MAX_CODEBOOK_WORDS).toArrow()
    )
    return counts.sparkSession.sparkContext.broadcast(
        Codebook(top_symbols["symbol"].to_numpy()[::-1])
    )


def _train_branches(
    texts: DataFrame,
    contexts: Contexts,
    counts: DataFrame,
    codebook: Broadcast,
    settings: TreeSettings,
) -> list[DataFrame]:
    """Grow all branches, look up their hot nodes' probabilities, and prune by divergence."""
    spark = texts.sparkSession
    dtype = position_dtype(len(contexts.totals), settings.max_depth)

    def grow_shard(key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
        """Build a shard's branch entries and its lookup requests to the count shards."""
        positions = unpack_positions(packets, dtype, codebook.value)
        nodes, levels, *_, symbols = entries = branches.grow_branches(
            *positions, settings.min_count
        )
        nodes, symbols, _ = sort_by_symbol(
            merge_counts(nodes[levels == 0], symbols[levels == 0])
        )
        source_shards = np.full(len(nodes), key[0].as_py())
        requests = pack(
            contexts.shard_of(nodes, symbols),
            NODE_REQUEST_DTYPE,
            nodes,
            symbols,
            source_shards,
        )
        return _combine_packets(
            _pack_for_storage(key[0], branches.ENTRY_DTYPE, entries), requests
        )

    def lookup_probabilities(requests: pa.Table, packets: pa.Table) -> pa.Table:
        nodes, symbols, freqs = unpack(packets, COUNT_DTYPE)
        count_lookup = VectorizedHashTable(nodes ^ symbols, freqs)
        nodes, symbols, source_shards = unpack(requests, NODE_REQUEST_DTYPE)
        probs = [
            contexts.probabilities(count_lookup, nodes, symbols, leave_one_out)[-1]
            for leave_one_out in (False, True)
        ]
        return pa.table(
            pack(source_shards, NODE_RESPONSE_DTYPE, nodes ^ symbols, *probs)
        )

    def prune_shard(
        key: tuple[pa.Scalar, ...], entries: pa.Table, responses: pa.Table
    ) -> pa.Table:
        columns = unpack(entries, branches.ENTRY_DTYPE), unpack(
            responses, NODE_RESPONSE_DTYPE
        )
        lifts = branches.compute_retained_lifts(
            *columns, settings.discount, settings.min_divergence
        )
        nodes, levels, keys, symbols, values = lifts
        lifts = [nodes, levels, keys, codebook.value.shortened(symbols), values]
        branch_contexts = [
            column[symbols == branches.NO_WORD] for column in (nodes, keys)
        ]
        return _combine_packets(
            _pack_for_storage(key[0], branches.LIFT_DTYPE, lifts),
            _pack_for_storage(key[0], CONTEXT_DTYPE, branch_contexts),
        )

    def group_by_shard(packets_df: DataFrame) -> GroupedData:
        return repartition_for_fanout(packets_df, "shard").groupBy("shard")

    path = new_scratch_path(spark, "lifts")
    for turn in range(NUM_PASSES):
        with scratch_scope(spark), releasing_shuffles(spark):
            positions_df = _positions(
                texts, contexts, codebook, settings.max_depth, turn
            )
            entries_df = group_by_shard(positions_df).applyInArrow(
                grow_shard, PAIRED_PACKET_SCHEMA
            )
            entries_df, requests_df = _split_packets(materialize(entries_df, "grown"))
            responses_df = (
                group_by_shard(requests_df)
                .cogroup(group_by_shard(counts))
                .applyInArrow(lookup_probabilities, PACKET_SCHEMA)
            )
            lifts_df = (
                group_by_shard(entries_df)
                .cogroup(group_by_shard(responses_df))
                .applyInArrow(prune_shard, PAIRED_PACKET_SCHEMA)
            )
            # Use zstd because the lifts table is the largest and stays on disk the longest.
            lifts_df.write.parquet(path, mode="append", compression="zstd")
    return _split_packets(spark.read.schema(PAIRED_PACKET_SCHEMA).parquet(path))


def _combine_packets(first: pa.RecordBatch, second: pa.RecordBatch) -> pa.Table:
    """Combine two packet types in a ``PAIRED_PACKET_SCHEMA`` table; each can be read separately."""
    return _union_batches(first, second.rename_columns(["other_shard", "other_packet"]))


def _split_packets(paired_df: DataFrame) -> list[DataFrame]:
    """Split the output of ``_combine_packets`` into one DataFrame per packet type."""
    packet_dfs = paired_df.select("shard", "packet"), paired_df.select(
        "other_shard", "other_packet"
    )
    return [
        df.toDF("shard", "packet").where(col("shard").isNotNull()) for df in packet_dfs
    ]


def _hash_to_partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes & 0xFFFFFFFF) * parts >> 32


def _assign_branch_shards(
    contexts: Contexts,
    symbols: np.ndarray,
    places: np.ndarray,
    nodes: np.ndarray,
    depths: np.ndarray,
) -> np.ndarray:
    """Return each position's branch shard. The preceding word sets the pass without a tree walk."""
    keys = branches.child_keys(nodes, symbols[places - depths - 1])
    num_shards = contexts.branch_shards
    return _hash_to_partition(
        symbols[places - 1], NUM_PASSES
    ) * num_shards + _hash_to_partition(keys, num_shards)


def _positions(
    texts: DataFrame,
    contexts: Contexts,
    codebook: Broadcast,
    max_depth: int,
    turn: int,
    kept_filter: Broadcast | None = None,
) -> DataFrame:
    """Return the packed positions in pass ``turn`` whose contexts extend into a branch.

    If ``kept_filter`` is given, emit them as lookup requests (see ``lookups``) that include only
    the earlier context words that pass the Bloom filter.
    """
    dtype = position_dtype(len(contexts.totals), max_depth)

    def select_pass_positions(
        symbols: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return this pass's positions with their hot nodes, depths and remaining context lengths."""
        positions = (
            np.flatnonzero(_hash_to_partition(symbols[:-1], NUM_PASSES) == turn) + 1
        )
        nodes, depths = contexts.longest(symbols, positions)
        return [
            positions,
            nodes,
            depths,
            branches.max_context_lengths(lengths, max_depth)[positions] - depths,
        ]

    def emit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            symbols, lengths = encode_symbols(block["text"])
            pass_columns = select_pass_positions(symbols, lengths)
            idx = np.flatnonzero(pass_columns[-1] > 0)
            positions, nodes, depths, branch_depths = (
                column[idx] for column in pass_columns
            )
            shards = _assign_branch_shards(contexts, symbols, positions, nodes, depths)
            columns = symbols, [positions, depths, branch_depths], nodes
            yield pack_positions(
                shards,
                dtype,
                codebook.value,
                *columns,
                per_row=SHUFFLE_RECORDS_PER_PACKET,
            )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            doc_ids, (symbols, lengths) = block["doc_id"].to_numpy(), encode_symbols(
                block["text"]
            )
            positions, nodes, depths, remaining_depths = select_pass_positions(
                symbols, lengths
            )
            branch_starts = positions - depths - 1
            branch_depths, keys = branches.find_candidate_depths(
                kept_filter.value, symbols, nodes, branch_starts, remaining_depths
            )
            idx = np.flatnonzero(branch_depths > 0)
            positions = positions[idx]
            nodes = nodes[idx]
            depths = depths[idx]
            branch_depths = branch_depths[idx]
            shards = _assign_branch_shards(contexts, symbols, positions, nodes, depths)
            unique_idx, references = deduplicate_requests(
                keys[idx] ^ symbols[positions], shards
            )
            columns = (
                codebook.value,
                symbols,
                [positions[unique_idx], depths[unique_idx], branch_depths[unique_idx]],
                nodes[unique_idx],
            )
            requests = pack_positions(
                shards[unique_idx], dtype, *columns, per_row=SHUFFLE_RECORDS_PER_PACKET
            )
            yield from build_request_batches(
                requests, dtype, references, np.repeat(doc_ids, lengths)[positions - 1]
            )

    if kept_filter:
        # Sort so that a retried task numbers its requests deterministically.
        return texts.sortWithinPartitions("doc_id").mapInArrow(
            emit_requests, f"{POSITIONS_SCHEMA}, {REQUEST_TAG_SCHEMA}"
        )
    return texts.mapInArrow(emit_positions, POSITIONS_SCHEMA)


def _union_batches(*batches: pa.RecordBatch) -> pa.Table:
    """Union batches with different schemas, filling missing columns with nulls."""
    return pa.concat_tables(map(pa.table, batches), promote_options="default")


def _pack_for_storage(
    shard: pa.Scalar, dtype: np.dtype, columns: list[np.ndarray]
) -> pa.RecordBatch:
    return pack(
        np.full(len(columns[0]), shard.as_py()),
        dtype,
        *columns,
        per_row=STORED_RECORDS_PER_PACKET,
    )


def _sum_by_key(key: str, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Group by ``keys`` and sum each value column."""
    group_ids, unique_keys = pd.factorize(keys.astype(np.int64))
    sums = [np.bincount(group_ids, column).astype(float) for column in values.values()]
    return pa.record_batch([unique_keys, *sums], [key, *values])


def _sum_by_node(
    partial_sums_df: DataFrame, contexts: Contexts
) -> dict[str, np.ndarray]:
    """Aggregate partial sums and collect them as arrays indexed by hot node."""
    value_cols = partial_sums_df.columns[1:]
    sums = np.zeros((len(value_cols), len(contexts.totals)))
    totals_df = (
        partial_sums_df.groupBy("node").sum(*value_cols).toDF("node", *value_cols)
    )
    for node, *values in materialize_and_release(totals_df, "node_sums").collect():
        sums[:, node] = values
    return dict(zip(value_cols, sums, strict=True))


def _find_hot_candidates(
    texts: DataFrame, settings: TreeSettings
) -> tuple[int, list[tuple]]:
    """Return the symbol count and a superset of the hot contexts, at most 2 / hot_share per depth.

    Each block reports the contexts that reach half of ``hot_share`` locally. A context's unreported
    occurrences total less than half of ``hot_share`` across the corpus, so the reported counts of a
    hot context add up to at least the other half.
    """
    min_share = settings.hot_share / 2

    def count_frequent_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            symbols = encode_symbols(block["text"])[0]
            positions = np.arange(1, len(symbols))
            context_ids = np.zeros(len(symbols) - 1, np.int64)
            for depth in range(settings.max_depth + 1):
                counts = np.bincount(context_ids)
                is_frequent = counts >= min_share * (len(symbols) - 1)
                sample_positions = np.zeros_like(counts)
                sample_positions[context_ids] = positions
                candidates = symbols[
                    sample_positions[is_frequent, None] - np.arange(depth, 0, -1)
                ]
                candidates = to_list_array(
                    candidates.ravel(), np.arange(len(candidates) + 1) * depth
                )
                yield pa.record_batch(
                    [candidates, counts[is_frequent]], ["context", "count"]
                )
                # Contexts must not cross document boundaries.
                can_extend = is_frequent[context_ids] & (
                    (symbols[positions - depth] != END_SYMBOL) | (depth == 0)
                )
                positions = positions[can_extend]
                context_ids = pd.factorize(
                    context_ids[can_extend] ^ symbols[positions - depth - 1]
                )[0]

    block_counts_df = texts.mapInArrow(
        count_frequent_contexts, "context array<long>, count long"
    )
    totals_df = block_counts_df.groupBy("context").agg(F.sum("count").alias("count"))
    totals_df = materialize_and_release(totals_df, "reports")
    tokens = totals_df.agg(zeroifnull(F.max("count"))).first()[0]
    frequent_df = totals_df.where(
        (col("count") >= min_share * tokens) & (size("context") > 0)
    )
    return tokens, [tuple(row.context) for row in frequent_df.collect()]


def _count_symbols(texts: DataFrame, contexts: Contexts) -> DataFrame:
    """Count next symbols per context, pre-aggregating within each task before merging by shard."""

    def merge_partials(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        return merge_counts(*map(np.concatenate, zip(*parts, strict=True)))

    def pack_by_shard(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        nodes, symbols, freqs = sort_by_symbol(merge_partials(parts))
        return pack(
            contexts.shard_of(nodes, symbols), COUNT_DTYPE, nodes, symbols, freqs
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for block in iter_text_blocks(batches):
            symbols = encode_symbols(block["text"])[0]
            parts += [
                merge_counts(nodes, symbols[positions])
                for positions, nodes in contexts.walk(symbols)
            ]
            if sum(len(part[0]) for part in parts) > RECORD_BATCH_SIZE:
                yield pack_by_shard(parts)
                parts = []
        if parts:
            yield pack_by_shard(parts)

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            if sum(len(part[0]) for part in parts[1:]) > RECORD_BATCH_SIZE:
                parts = [merge_partials(parts)]
            parts.append(unpack(batch, COUNT_DTYPE))
        yield _pack_for_storage(
            key[0], COUNT_DTYPE, sort_by_symbol(merge_partials(parts))
        )

    shard_groups = repartition_for_fanout(
        texts.mapInArrow(count_partition, PACKET_SCHEMA), "shard"
    ).groupBy("shard")
    return materialize_and_release(
        shard_groups.applyInArrow(aggregate_shard, PACKET_SCHEMA), "counts"
    )


def _map_shards(
    counts: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard's nodes, symbols and counts."""

    def apply_to_shard(packets: pa.Table) -> pa.Table:
        return pa.table(func(*unpack(packets, COUNT_DTYPE)))

    return counts.groupBy("shard").applyInArrow(apply_to_shard, schema)


def _collect_frequent_entries(
    tree: SuffixTree, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect the keys and metrics of each shard's most frequent entries, up to ``limit`` in total.

    A tenth of the limit is reserved so that the hottest entries are included regardless of shard
    count. Each entry has one row of metrics; a trailing row of zeros is the default for all others.
    """
    contexts = tree.contexts
    reserved_entries = limit // 10

    def select_top_entries(
        nodes: np.ndarray, symbols: np.ndarray, freqs: np.ndarray
    ) -> pa.RecordBatch:
        retained_idx = np.flatnonzero(contexts.is_kept[nodes])
        keys = nodes ^ symbols
        num_hot = np.count_nonzero(
            freqs[retained_idx] * float(reserved_entries) >= contexts.totals.sum()
        )
        top_idx = retained_idx[
            np.argsort(-freqs[retained_idx])[
                : max(num_hot, (limit - reserved_entries) // contexts.shards)
            ]
        ]
        metrics = contexts.measures(
            VectorizedHashTable(keys, freqs), nodes[top_idx], symbols[top_idx]
        )
        return pa.record_batch([keys[top_idx], *metrics], ["key", *SUM_COLUMNS[1:]])

    schema = "key long, n_known double, base_score double, score double"
    frequent_df = materialize_and_release(
        _map_shards(tree.counts, select_top_entries, schema), "common"
    )
    keys, *metrics = frequent_df.toArrow().columns
    metric_rows = np.column_stack([metric.to_numpy() for metric in metrics])
    return pd.Index(keys.to_numpy()), np.vstack([metric_rows, np.zeros(len(metrics))])


def score_texts(
    docs_df: DataFrame, tree: SuffixTree, broadcast_entries: int = BROADCAST_ENTRIES
) -> DataFrame:
    """Compute each document's ``score``, the log10 probability of its full ``text`` under the tree.

    Also returns ``n_tokens`` (including the end symbol), ``n_known`` (tokens seen in training),
    ``base_score`` (root context only) and ``perplexity``. Up to ``broadcast_entries`` of the most
    frequent entries are broadcast to keep hot words out of the shuffle. The rest are fetched from
    their shards, so this setting affects the execution plan but never the scores.

    Null text is treated as empty. Rows with a null id are dropped, the rest are deduplicated by id
    (see ``deduplicate_by_id``), and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    spark = docs_df.sparkSession
    contexts = tree.contexts
    max_depth = tree.max_depth
    frequent_entries = spark.sparkContext.broadcast(
        _collect_frequent_entries(tree, broadcast_entries)
    )
    partial_schema = ", ".join(
        ["doc_id long", *(f"{name} double" for name in SUM_COLUMNS)]
    )

    def estimate_branch_load(
        symbols: np.ndarray, lengths: np.ndarray, *position_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Return an upper bound on the number of these positions sent to each branch shard."""
        idx = np.flatnonzero(
            branches.max_context_lengths(lengths, max_depth)[1:] > position_columns[-1]
        )
        shard_load = np.bincount(
            _assign_branch_shards(
                contexts, symbols, *(column[idx] for column in position_columns)
            )
        )
        return pa.record_batch(
            [np.flatnonzero(shard_load), shard_load[shard_load > 0]],
            ["entered", "positions"],
        )

    def emit_requests(
        nodes: np.ndarray, symbols: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of deduplicated lookup requests for each pass."""
        shards = contexts.shard_of(nodes, symbols)
        keys = nodes ^ symbols
        pass_ids = shards % NUM_PASSES
        for idx in (np.flatnonzero(pass_ids == turn) for turn in range(NUM_PASSES)):
            unique_idx, references = deduplicate_requests(keys[idx], shards[idx])
            unique_idx = idx[unique_idx]
            requests = pack(
                shards[unique_idx],
                REQUEST_DTYPE,
                nodes[unique_idx],
                symbols[unique_idx],
                per_row=STORED_RECORDS_PER_PACKET,
            )
            yield from build_request_batches(
                requests, REQUEST_DTYPE, references, doc_ids[idx]
            )

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield rare-symbol requests, partial sums for broadcast entries, and branch shard load."""
        frequent_keys, metrics = frequent_entries.value
        for block in iter_text_blocks(batches):
            doc_ids, (symbols, lengths) = block["doc_id"].to_numpy(), encode_symbols(
                block["text"]
            )
            positions, doc_offsets = (
                np.arange(1, len(symbols)),
                counts_to_offsets(lengths)[:-1],
            )
            nodes, depths = contexts.longest(symbols, positions)
            entry_idx = frequent_keys.get_indexer(nodes ^ symbols[1:])
            sums = [
                np.add.reduceat(values, doc_offsets)
                for values in metrics.take(entry_idx, axis=0).T
            ]
            rare_idx = np.flatnonzero(entry_idx < 0)
            yield from _union_batches(
                *emit_requests(
                    nodes[rare_idx],
                    symbols[rare_idx + 1],
                    np.repeat(doc_ids, lengths)[rare_idx],
                ),
                pa.record_batch(
                    [doc_ids, lengths.astype(float), *sums], ["doc_id", *SUM_COLUMNS]
                ),
                estimate_branch_load(symbols, lengths, positions, nodes, depths),
            ).to_batches()

    def score_rare(request_rows: pa.Table, packets: pa.Table) -> pa.Table:
        nodes, symbols, freqs = unpack(packets, COUNT_DTYPE)

        def compute_metrics(requests: pa.Table) -> np.ndarray:
            return contexts.measures(
                VectorizedHashTable(nodes ^ symbols, freqs),
                *unpack(requests, REQUEST_DTYPE),
            )

        return build_responses(request_rows, REQUEST_DTYPE, compute_metrics)

    texts = deduplicate_by_id(docs_df.select(col("doc_id").cast("long"), "text"))
    # Resolve and release the rare-symbol requests before generating the branch requests.
    with rolling_table(spark, "packets") as store, releasing_shuffles(spark):
        schema = f"{PACKET_SCHEMA}, {REQUEST_TAG_SCHEMA}, {partial_schema}, entered long, positions long"
        staged_df = store(texts.mapInArrow(score_frequent, schema))
        frequent_entries.unpersist()
        load_aggs = F.sum(length("packet")).alias("size"), F.sum("positions").alias(
            "positions"
        )
        load_df = materialize(
            staged_df.groupBy("shard", "entered").agg(*load_aggs), "load"
        )
        frequent_scores_df = staged_df.where(col("doc_id").isNotNull()).select(
            "doc_id", *SUM_COLUMNS
        )
        partial_dfs = [materialize(frequent_scores_df, "known")]
        for turn in range(NUM_PASSES):
            in_pass = col("shard") % NUM_PASSES == turn
            requests_df = staged_df.where(in_pass).select("shard", "packet", "ticket")
            request_groups, count_groups = _split_busy_shards(
                requests_df, tree.counts, load_df.where(in_pass)
            )
            responses_df = request_groups.cogroup(count_groups).applyInArrow(
                score_rare, RESPONSE_SCHEMA
            )
            partial_dfs.append(
                materialize(sum_by_document(responses_df, SUM_COLUMNS[1:]), "answers")
            )
    kept_filter = _kept_filter(tree)
    load_df = load_df.select(col("entered").cast("int").alias("shard"), "positions")
    partial_dfs += [
        _score_branches(texts, tree, kept_filter, load_df, turn)
        for turn in range(NUM_PASSES)
    ]
    kept_filter.unpersist()
    totals_df = (
        union_all(partial_dfs)
        .groupBy("doc_id")
        .sum(*SUM_COLUMNS)
        .toDF("doc_id", *SUM_COLUMNS)
    )
    integer_cols = {name: col(name).cast("long") for name in SUM_COLUMNS[:2]}
    return totals_df.withColumns(
        integer_cols | {"perplexity": F.pow(10, -col("score") / col("n_tokens"))}
    )


def _kept_filter(tree: SuffixTree) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter of all retained branch contexts."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, keys in (unpack(batch, CONTEXT_DTYPE) for batch in batches):
            yield pa.record_batch(
                branches.bloom_filter_positions(keys), ["word", "bits"]
            )

    masks_df = tree.branch_contexts.mapInArrow(
        compute_bit_masks, "word long, bits long"
    )
    word_idx, bits = masks_df.groupBy("word").agg(bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(branches.BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[word_idx.to_numpy()] = bits.to_numpy()
    return tree.lifts.sparkSession.sparkContext.broadcast(bloom_filter)


def _score_branches(
    texts: DataFrame,
    tree: SuffixTree,
    kept_filter: Broadcast,
    load_df: DataFrame,
    turn: int,
) -> DataFrame:
    """Compute the contribution of the branches in pass ``turn`` to each document's ``score``."""
    contexts = tree.contexts
    codebook = tree.codebook
    num_shards = tree.contexts.branch_shards
    dtype = position_dtype(len(contexts.totals), tree.max_depth)

    def score_shard(request_rows: pa.Table, packets: pa.Table) -> pa.Table:
        def compute_lifts(requests: pa.Table) -> list[np.ndarray]:
            nodes, words, symbols = unpack_positions(requests, dtype, codebook.value)
            lookup_columns = nodes, words, codebook.value.shortened(symbols)
            return [
                branches.sum_lifts(
                    unpack(packets, branches.LIFT_DTYPE), *lookup_columns
                )
            ]

        return build_responses(request_rows, dtype, compute_lifts)

    in_pass = col("shard").between(turn * num_shards, (turn + 1) * num_shards - 1)
    position_bytes = dtype.itemsize + REFERENCE_BYTES
    sizes_df = load_df.where(in_pass).withColumn(
        "size", col("positions") * position_bytes
    )
    requests_df = _positions(
        texts, contexts, codebook, tree.max_depth, turn, kept_filter
    )
    request_groups, lift_groups = _split_busy_shards(
        requests_df, tree.lifts.where(in_pass), sizes_df
    )
    responses_df = request_groups.cogroup(lift_groups).applyInArrow(
        score_shard, RESPONSE_SCHEMA
    )
    return materialize_and_release(sum_by_document(responses_df, ["score"]), "lifted")


def _split_busy_shards(
    requests: DataFrame, counts: DataFrame, sizes: DataFrame
) -> list[GroupedData]:
    """Salt requests and replicate counts by each shard's request ``sizes``, grouped for a cogroup."""
    num_replicas = ceil(F.sum("size") / REQUEST_BYTES_PER_TASK).alias("copies")
    replication_df = materialize(sizes.groupBy("shard").agg(num_replicas), "demand")
    num_shards = replication_df.count()
    inputs_with_salts = (
        (requests, pmod(xxhash64("packet"), col("copies"))),
        (counts, explode(sequence(lit(0), col("copies") - 1))),
    )
    return [
        lookup_join(df, replication_df, ["shard"], "inner", num_shards)
        .select(*df.columns, salt.alias("part"))
        .groupBy("shard", "part")
        for df, salt in inputs_with_salts
    ]
