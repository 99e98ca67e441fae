"""Probabilistic suffix tree structure and the vectorized operations that tasks run on it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa

from tillworks.llm.arrays import mix
from tillworks.llm.words import tokenize_on_whitespace

ROOT = 0
END_SYMBOL = 0x454E44 << 40
PSEUDO_COUNT = 0.5


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and end markers, and the symbol count of each text.

    Each text's END_SYMBOL is also the initial context of the next text. An extra one is prepended
    for the first text.
    """
    words = tokenize_on_whitespace(texts)
    return (
        np.insert(words.hashes().view(np.int64), words.offsets, END_SYMBOL),
        np.diff(words.offsets) + 1,
    )


def merge_counts(
    nodes: np.ndarray, symbols: np.ndarray, counts: np.ndarray | None = None
) -> list:
    """Sum counts by (node, symbol) pair, using the pair's XOR as the grouping key."""
    pair_ids, keys = pd.factorize(nodes ^ symbols)
    pair_nodes = np.empty(len(keys), np.int32)
    pair_nodes[pair_ids] = nodes
    return [
        pair_nodes,
        keys ^ pair_nodes,
        np.bincount(pair_ids, counts).astype(np.int64),
    ]


def sort_by_symbol(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sort the node, symbol and count columns by symbol for better compression."""
    order = np.argsort(columns[1])
    return [column[order] for column in columns]


class VectorizedHashTable:
    """A hash table that looks up arrays of keys and returns 0 for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.index = pd.Index(keys)
        self.values = np.append(values, 0)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.index.get_indexer(keys)]


@dataclass(frozen=True)
class Contexts:
    """A suffix tree stored as arrays indexed by node id.

    Each node is a context. Its parent is the same context without the oldest symbol.
    """

    children: VectorizedHashTable  # keyed by the XOR of a node and the symbol preceding its context
    ancestors: (
        np.ndarray
    )  # one row per depth from 1, padded with ROOT beyond a node's depth
    is_kept: np.ndarray
    totals: np.ndarray  # number of symbols observed after the context
    kinds: np.ndarray  # number of distinct symbols observed after the context
    discount: float
    shards: int  # number of shards for these nodes' symbol counts
    branch_shards: int  # number of branch shards per pass

    @classmethod
    def of(
        cls, contexts: Sequence[tuple], discount: float, shards: int, branch_shards: int
    ) -> "Contexts":
        """Build a tree from ``contexts`` (oldest symbol first), which must include all suffixes."""
        sorted_contexts = sorted(contexts, key=lambda context: (len(context), context))
        node_ids = {
            context: node_id for node_id, context in enumerate([(), *sorted_contexts])
        }
        ancestors = np.zeros(
            (max(map(len, sorted_contexts), default=1), len(node_ids)), np.int32
        )
        for context in sorted_contexts:
            for depth in range(len(context)):
                ancestors[depth, node_ids[context]] = node_ids[context[-depth - 1 :]]
        edges = np.array(
            [node_ids[context[1:]] ^ context[0] for context in sorted_contexts],
            np.int64,
        )
        children = VectorizedHashTable(edges, np.arange(1, len(node_ids)))
        zeros = np.zeros(len(node_ids), np.int64)
        is_kept = np.ones(len(node_ids), bool)
        return cls(
            children, ancestors, is_kept, zeros, zeros, discount, shards, branch_shards
        )

    @property
    def depths(self) -> np.ndarray:
        return np.count_nonzero(self.ancestors, axis=0)

    def pruned(self, keep_mask: np.ndarray) -> "Contexts":
        """Return a copy that retains only the nodes in ``keep_mask`` and their ancestors."""
        is_kept = np.zeros_like(self.is_kept)
        is_kept[ROOT] = is_kept[self.ancestors[:, keep_mask]] = True
        return replace(self, is_kept=is_kept)

    def walk(
        self, symbols: np.ndarray, positions: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0, yield the positions following a retained context, and its node."""
        positions = np.arange(1, len(symbols)) if positions is None else positions
        nodes, depth = np.full(len(positions), ROOT), 0
        while len(positions):
            yield positions, nodes
            depth += 1
            nodes = self.children[nodes ^ symbols[positions - depth]]
            matched = np.flatnonzero((nodes != ROOT) & self.is_kept[nodes])
            positions = positions[matched]
            nodes = nodes[matched]

    def longest(self, symbols: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Return the node and depth of the longest retained context preceding each position."""
        nodes, depths = np.zeros((2, len(symbols)), np.int32)
        for depth, (matched, matched_nodes) in islice(
            enumerate(self.walk(symbols, positions)), 1, None
        ):
            nodes[matched], depths[matched] = matched_nodes, depth
        return [nodes[positions], depths[positions]]

    def shard_of(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the shard that holds each symbol's counts for a node and its ancestors.

        To avoid skew, a frequent symbol (one that is itself a context) is salted with the preceding
        word. Its root count may then be in another shard, but every task can read it as that
        context's total.
        """
        salts = self.ancestors[0][nodes] * (self.children[symbols] != ROOT)
        return (mix((symbols ^ salts).view(np.uint64)) >> 32) * self.shards >> 32

    def probabilities(
        self,
        counts: VectorizedHashTable,
        nodes: np.ndarray,
        symbols: np.ndarray,
        leave_one_out: bool = False,
    ) -> np.ndarray:
        """Return each symbol's probability given its node's ancestor, with one row per depth.

        The root uses additive smoothing, adding half a count to every word and to a single class
        for unseen words. Deeper nodes use absolute discounting, interpolated with the parent's
        distribution. ``leave_one_out`` excludes one occurrence of the (node, symbol) pair.
        """
        symbol_nodes = self.children[symbols]
        observed = (
            np.where(symbol_nodes != ROOT, self.totals[symbol_nodes], counts[symbols])
            - leave_one_out
        )
        probs = [(observed + PSEUDO_COUNT) / (self.root_mass - leave_one_out)]
        for ancestors in self.ancestors:
            active = np.flatnonzero(ancestors[nodes])
            node = ancestors[nodes[active]]
            observed = counts[node ^ symbols[active]] - leave_one_out
            distinct_counts = self.kinds[node] - (leave_one_out & (observed == 0))
            mass = (
                np.maximum(observed - self.discount, 0)
                + self.discount * distinct_counts * probs[-1][active]
            )
            probs.append(probs[-1].copy())
            probs[-1][active] = mass / (self.totals[node] - leave_one_out)
        return np.array(probs)

    @property
    def root_mass(self) -> float:
        return self.totals[ROOT] + PSEUDO_COUNT * (self.kinds[ROOT] + 1)

    def measures(
        self, counts: VectorizedHashTable, nodes: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return three rows: an in-vocabulary flag and log10 probabilities at the root and node."""
        probs = self.probabilities(counts, nodes, symbols)
        return np.array(
            [probs[0] > PSEUDO_COUNT / self.root_mass, *np.log10(probs[[0, -1]])]
        )
