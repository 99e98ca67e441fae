"""Suffix tree branches: the contexts that extend the hot contexts shared with every task.

A branch consists of a hot node extended by one preceding word, plus all longer contexts with that
suffix. Each branch is stored entirely in one shard, where it is built, pruned and queried. Like
words, its contexts are identified by 64-bit hashes.
"""

import numpy as np
import pandas as pd

from tillworks.llm.arrays import mix, concat_ranges

NO_WORD = 0x4E4F4E45 << 32
# How often a symbol follows a context that is ``level`` + 1 words longer than its hot node.
ENTRY_DTYPE = np.dtype(
    [("node", "<i4"), ("level", "<i2")]
    + [(name, "<i8") for name in ("parent", "context", "count", "symbol")]
)
# What a retained context adds to a symbol's log10 probability. NO_WORD covers all unseen symbols.
LIFT_DTYPE = np.dtype(
    [
        ("node", "<i4"),
        ("level", "<i2"),
        ("context", "<i8"),
        ("symbol", "<i8"),
        ("lift", "<f8"),
    ]
)
# Size of the Bloom filter of retained contexts. False positives do not affect scores.
BLOOM_FILTER_WORDS = 1 << 20


def child_keys(parent_keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix((parent_keys ^ words).view(np.uint64)).view(np.int64)


def bloom_filter_positions(keys: np.ndarray) -> list[np.ndarray]:
    """Return the Bloom filter word index and bit mask for each context key."""
    return [
        keys & (BLOOM_FILTER_WORDS - 1),
        (1 << (keys >> 40 & 63)) | (1 << (keys >> 50 & 63)),
    ]


def bloom_might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word_indices, bit_masks = bloom_filter_positions(keys)
    return bloom_filter[word_indices] & bit_masks == bit_masks


def max_context_lengths(lengths: np.ndarray, max_depth: int) -> np.ndarray:
    """Return the maximum context length at each position, bounded by the start of its text."""
    return np.append(0, np.minimum(concat_ranges(1, lengths), max_depth))


def find_candidate_depths(
    bloom_filter: np.ndarray,
    symbols: np.ndarray,
    nodes: np.ndarray,
    start_positions: np.ndarray,
    max_levels: np.ndarray,
) -> list[np.ndarray]:
    """Return how many words a retained context may extend each node by, per the Bloom filter.

    Scans up to ``max_levels`` words backwards from ``start_positions``. Also returns the key of
    each longest candidate context.
    """
    levels = np.zeros(len(nodes), np.int32)
    active = np.flatnonzero(max_levels)
    keys = nodes[active]
    level = 0
    longest_keys = np.zeros(len(nodes), np.int64)
    while len(active):
        keys = child_keys(keys, symbols[start_positions[active] - level])
        selected = np.flatnonzero(bloom_might_contain(bloom_filter, keys))
        level = level + 1
        active, keys = active[selected], keys[selected]
        levels[active], longest_keys[active] = level, keys
        selected = np.flatnonzero(max_levels[active] > level)
        active, keys = active[selected], keys[selected]
    return [levels, longest_keys]


def grow_branches(
    nodes: np.ndarray, words: np.ndarray, symbols: np.ndarray, min_count: int
) -> list:
    """Build ENTRY_DTYPE columns, level by level, for contexts seen at least ``min_count`` times."""
    active = np.arange(len(nodes))
    parent_keys = nodes.astype(np.int64)
    level_columns = []
    for level, prev_words in enumerate(words.T):
        keys = child_keys(parent_keys, prev_words[active])
        context_ids = pd.factorize(keys)[0]
        is_candidate = (np.bincount(context_ids)[context_ids] >= min_count) & (
            prev_words[active] != NO_WORD
        )
        candidates = np.flatnonzero(is_candidate)
        active = active[candidates]
        parent_keys = parent_keys[candidates]
        keys = keys[candidates]
        entry_ids = pd.factorize(keys ^ symbols[active])[0]
        counts = np.bincount(entry_ids)
        entry_rows = np.empty_like(counts)
        entry_rows[entry_ids] = np.arange(len(active))
        # Sort entries by context for better compression.
        entry_rows = entry_rows[np.argsort(keys[entry_rows])]
        context = [
            nodes[active[entry_rows]],
            np.full(len(entry_rows), level),
            parent_keys[entry_rows],
            keys[entry_rows],
        ]
        level_columns.append(
            [*context, counts[entry_ids[entry_rows]], symbols[active[entry_rows]]]
        )
        parent_keys = keys
    return [np.concatenate(column) for column in zip(*level_columns, strict=True)]


def compute_retained_lifts(
    entries: list, hot_node_probs: list, discount: float, min_divergence: float
) -> list:
    """Return LIFT_DTYPE columns for contexts that diverge from their parent, and their ancestors.

    ``hot_node_probs`` holds the XOR key of each (hot node, symbol) pair, the symbol's probability
    at that node, and its leave-one-out probability.
    """
    nodes, levels, parent_keys, keys, counts, symbols = entries
    context_ids, unique_keys = pd.factorize(keys)
    totals = np.bincount(context_ids, counts)
    distinct_counts = np.bincount(context_ids)
    pair_keys = hot_node_probs[0]
    probs = np.array(hot_node_probs[1:])
    ratios = np.empty((2, len(keys)))
    held_out = np.array([[0], [1]])
    rows_by_level = [np.flatnonzero(levels == level) for level in np.unique(levels)]
    for rows in rows_by_level:
        parent_probs = probs[
            :, pd.Index(pair_keys).get_indexer(parent_keys[rows] ^ symbols[rows])
        ]
        adjusted_counts = counts[rows] - held_out
        backoff_mass = (
            discount
            * (distinct_counts[context_ids[rows]] - (adjusted_counts == 0))
            * parent_probs
        )
        probs = (np.maximum(adjusted_counts - discount, 0) + backoff_mass) / (
            totals[context_ids[rows]] - held_out
        )
        pair_keys, ratios[:, rows] = keys[rows] ^ symbols[rows], probs / parent_probs

    is_retained = (
        np.bincount(context_ids, counts * np.log(ratios[1])) >= min_divergence * totals
    )
    index = pd.Index(unique_keys)
    for rows in reversed(rows_by_level[1:]):
        is_retained[
            index.get_indexer(parent_keys[rows[is_retained[context_ids[rows]]]])
        ] = True

    context_rows = np.empty_like(distinct_counts)
    context_rows[context_ids] = np.arange(len(keys))
    retained_rows = np.flatnonzero(is_retained[context_ids])
    output_rows = np.append(retained_rows, context_rows[is_retained])
    lift_symbols = np.append(
        symbols[retained_rows], np.full(len(output_rows) - len(retained_rows), NO_WORD)
    )
    lifts = np.log10(
        np.append(
            ratios[0, retained_rows], (discount * distinct_counts / totals)[is_retained]
        )
    )
    return [
        nodes[output_rows],
        levels[output_rows],
        keys[output_rows],
        lift_symbols,
        lifts,
    ]


def sum_lifts(
    lift_table: list, nodes: np.ndarray, words: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return each symbol's log10 probability gain from its hot node to its longest retained context."""
    *_, contexts, lift_symbols, lifts = lift_table
    index = pd.Index(contexts ^ lift_symbols)
    totals = np.zeros(len(nodes))
    active, keys = np.arange(len(nodes)), nodes
    for prev_words in words.T:
        extendable = np.flatnonzero(prev_words[active] != NO_WORD)
        active = active[extendable]
        keys = child_keys(keys[extendable], prev_words[active])
        backoff_rows = index.get_indexer(keys ^ NO_WORD)
        retained = np.flatnonzero(backoff_rows >= 0)
        active = active[retained]
        keys = keys[retained]
        backoff_rows = backoff_rows[retained]
        symbol_rows = index.get_indexer(keys ^ symbols[active])
        totals[active] += lifts[np.where(symbol_rows >= 0, symbol_rows, backoff_rows)]
    return totals
