"""Near-duplicate detection using MinHash LSH, with candidates verified on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose signatures match in a band share a bucket. Each member is compared only with the
   bucket's centre (a star graph), so a bucket of n members yields n - 1 candidate pairs.
3. A star misses edges between members that both differ from the centre. Members of these unresolved
   buckets are regrouped by their rarest shingles (prefix filtering), which misses no edge between
   them.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    row_number,
    struct,
)

from tillworks.llm.arrays import to_list_array, iter_text_blocks
from tillworks.llm.frames import (
    apply_in_blocks,
    deduplicate_by_id,
    materialize_and_release,
)
from tillworks.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup_join, tiled_join
from tillworks.sources.scratch import materialize

# Few buckets reach the final join, so split them into small tiles to increase parallelism.
TILE_MEMBERS = 64


class SimilaritySettings(NamedTuple):
    """Shingle size, Jaccard threshold and LSH banding parameters.

    A pair at the threshold shares no bucket with probability (1 - threshold ** rows) ** bands,
    which is three in a million by default, and lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Check whether ``overlap / union_size`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(str(self.threshold))
        return (
            overlap.cast("long") * threshold.denominator
            >= union_size * threshold.numerator
        )


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Texts are split on whitespace, with ASCII letters lowercased. Returns one row per document with
    ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (whether
    the document has that id). Shingles are compared by 64-bit hash, and only between two documents.

    A text shorter than one shingle yields a single shingle of all its words. Null texts and texts
    without words match nothing. Rows with a null id are dropped, rows are deduplicated by id (see
    ``deduplicate_by_id``), other columns are ignored, and empty input gives empty output.
    """
    texts_df = deduplicate_by_id(docs_df.select(col("doc_id").cast("long"), "text"))
    sketches_df = materialize(_compute_sketches(texts_df, similarity), "sketches")
    duplicates_df = _find_identical_sets(sketches_df)
    distinct_df = lookup_join(
        sketches_df, duplicates_df, ["doc_id"], "left_anti", duplicates_df.count()
    )
    buckets_df = distinct_df.where(col("size") > 0).select(
        explode("bands").alias("bucket"), col("doc_id").alias("node"), "size"
    )
    # Use the smallest set as the centre: when members share boilerplate, it is closest to the rest.
    members_df = materialize_and_release(
        _with_bucket_centres(buckets_df, struct("size", "node")), "members"
    )

    nodes_df = materialize(members_df.select("node").distinct(), "nodes")
    sets = materialize(_compute_node_shingles(texts_df, nodes_df, similarity), "sets")
    components = _joined(
        nodes_df.withColumn("component", col("node")),
        _build_star_edges(members_df),
        sets,
        similarity,
    )
    unresolved_df = materialize(
        _find_unresolved_members(members_df, components).select("node").distinct(),
        "unsettled",
    )
    if not unresolved_df.isEmpty():
        components = _find_cross_component_edges(
            unresolved_df, components, sets, similarity
        )

    labelled_df = lookup_join(
        sketches_df, duplicates_df, ["doc_id"], key_count=duplicates_df.count()
    )
    labelled_df = labelled_df.withColumn("node", coalesce("node", "doc_id"))
    component_id = coalesce("component", "node")
    return labelled_df.join(components, "node", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts_df: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each document's shingle set ``size``, ``digest`` and LSH bucket keys (``bands``)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, offsets = compute_shingle_sets(
                block["text"], similarity.shingle_words
            )
            digests = [
                hashlib.sha256(hashes[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            signatures = compute_signatures(
                hashes, offsets, similarity.bands * similarity.rows
            )
            keys = compute_band_keys(signatures, similarity.rows).ravel()
            bands = to_list_array(keys, np.arange(len(offsets)) * similarity.bands)
            columns = [block["doc_id"], np.diff(offsets), pa.array(digests), bands]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "bands"])

    return texts_df.mapInArrow(
        sketch_partition, "doc_id long, size long, digest binary, bands array<long>"
    )


def _find_identical_sets(sketches_df: DataFrame) -> DataFrame:
    """Map each duplicate to the smallest id with the same shingle set, returned as ``node``."""
    non_empty_df = sketches_df.where(col("size") > 0).select("digest", "doc_id")
    groups_df = non_empty_df.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    matched_df = lookup_join(
        non_empty_df, groups_df.where(col("copies") > 1), ["digest"], "inner"
    )
    duplicates_df = matched_df.where(col("doc_id") != col("node")).select(
        "doc_id", "node"
    )
    return materialize(duplicates_df, "copies")


def _compute_node_shingles(
    texts_df: DataFrame, nodes_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute ``shingles`` for the given nodes only, as the sets take more space than the texts."""

    def shingle_block(block: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(block, similarity.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    node_texts_df = lookup_join(
        texts_df.toDF("node", "text"), nodes_df, ["node"], "left_semi", nodes_df.count()
    )
    return node_texts_df.select(
        "node",
        apply_in_blocks(shingle_block, "array<long>", col("text")).alias("shingles"),
    )


def _with_bucket_centres(members_df: DataFrame, rank: Column) -> DataFrame:
    """Add the minimum ``rank`` of each ``bucket`` as ``centre``, dropping singleton buckets."""
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.min(rank).alias("centre"),
        count("*").alias("peers"),
        F.min("size").alias("least_size"),
    )
    return lookup_join(
        members_df, bucket_stats_df.where(col("peers") > 1), ["bucket"], "inner"
    )


def _build_star_edges(members_df: DataFrame) -> DataFrame:
    return members_df.select("node", "centre.node").toDF("src", "dst")


def _joined(
    components: DataFrame,
    pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return each ``node`` and its ``component`` after merging ``pairs`` that meet the threshold."""
    pairs = pairs.where(col("src") != col("dst")).distinct()
    # Join on the centre last, when rows are large enough for Spark to detect and split the skew.
    for endpoint in ("src", "dst"):
        pairs = pairs.join(sets.toDF(endpoint, f"{endpoint}_set"), endpoint)
    overlap = F.size(array_intersect("src_set", "dst_set"))
    union_size = F.size("src_set").cast("long") + F.size("dst_set") - overlap
    edges_df = pairs.where(similarity.reached(overlap, union_size))
    for endpoint in ("src", "dst"):
        edges_df = edges_df.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint
        )
    edges_df = edges_df.select("src_component", "dst_component").toDF("src", "dst")
    membership_df = components.select(
        col("component").alias("node"), col("node").alias("member")
    )
    merged_df = connected_components(membership_df, edges_df).select(
        "member", "group_id"
    )
    return materialize(merged_df.toDF("node", "component"), "components")


def _find_unresolved_members(members_df: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets where those members span multiple components."""
    non_centre_df = members_df.where(col("node") != col("centre.node")).join(
        components, "node"
    )
    is_split = F.min("component") < F.max("component")
    split_buckets_df = (
        non_centre_df.groupBy("bucket")
        .agg(is_split.alias("is_split"))
        .where("is_split")
    )
    return lookup_join(non_centre_df, split_buckets_df, ["bucket"], "left_semi")


def _find_cross_component_edges(
    nodes_df: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Find all cross-component edges within ``nodes_df`` and return the merged components.

    Based on PPJoin (Xiao et al., 2008). With each set sorted by ascending document frequency, a
    pair belongs to the bucket of its first shared shingle. The shingles ``skipped`` before it are
    not shared, which bounds the similarity and prunes boilerplate buckets. Star edges again do most
    of the work; only members left outside the centre's component are then compared with the others.
    """
    sets = materialize(
        lookup_join(sets, nodes_df, ["node"], "left_semi", nodes_df.count()), "sets"
    )
    postings_df = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("bucket"),
    )
    shared_shingles_df = postings_df.groupBy("bucket").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), desc("bucket"))
    size, skipped = col("size"), col("skipped")
    ranked_df = lookup_join(
        postings_df, shared_shingles_df, ["bucket"], "inner"
    ).select(
        "bucket",
        "node",
        "size",
        (size - row_number().over(frequency_window)).alias("skipped"),
    )
    prefixes_df = ranked_df.where(similarity.reached(size - skipped, size))
    members_df = _with_bucket_centres(
        materialize_and_release(prefixes_df, "prefixes"), struct(skipped, "node")
    )
    min_union_size = greatest(size + col("centre.skipped"), skipped + col("least_size"))
    members_df = materialize(
        members_df.where(similarity.reached(size - skipped, min_union_size)), "members"
    )

    components = _joined(components, _build_star_edges(members_df), sets, similarity)
    centres_df = components.toDF("centre_node", "centre_component")
    unresolved_df = materialize(
        _find_unresolved_members(members_df, components), "remaining"
    )
    unmatched_df = unresolved_df.join(
        centres_df, col("centre.node") == col("centre_node")
    )
    unmatched_df = unmatched_df.where(col("component") != col("centre_component"))
    min_skipped_df = unmatched_df.groupBy("bucket").agg(
        F.min("skipped").alias("least_skipped")
    )
    candidates_df = lookup_join(unresolved_df, min_skipped_df, ["bucket"], "inner")
    candidates_df = candidates_df.where(
        similarity.reached(size - skipped, size + col("least_skipped"))
    )
    candidates_df = candidates_df.select("bucket", "peers", struct("*").alias("other"))
    max_overlap = least(size - skipped, col("other.size") - col("other.skipped"))
    pairs = tiled_join(
        unmatched_df, candidates_df, "bucket", "peers", TILE_MEMBERS
    ).where(
        (col("component") != col("other.component"))
        & similarity.reached(max_overlap, size + col("other.size") - max_overlap)
    )
    return _joined(
        components,
        pairs.select("other.node", "node").toDF("src", "dst"),
        sets,
        similarity,
    )
