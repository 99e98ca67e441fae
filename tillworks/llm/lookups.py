"""Distributed lookups of sharded model entries, aggregated per document.

Requests are deduplicated within each bundle of documents, and responses are grouped by bundle.
Each document is therefore aggregated in one task, however many shards hold its entries.

There are two row types. A request row holds a packet of requests, and ``ticket.first`` is the index
of its first request. A document row holds the request indices that one document references, and
sets ``ticket.doc_id``. Document rows pass through one shard unchanged, which avoids materializing
or recomputing the bundle.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    to_binary_array,
    mix,
    counts_to_offsets,
    run_start_mask,
    to_struct_array,
)
from tillworks.llm.packets import argsort_by_shard, unpack

REQUEST_TAG_SCHEMA = "ticket struct<bundle: long, first: long, doc_id: long>"
RESPONSE_SCHEMA = "bundle long, first long, doc_id long, packet binary"
REFERENCE_BYTES = 4  # upper bound per request index


def _reference_dtype(requests: int) -> np.dtype:
    return np.dtype([("request", np.min_scalar_type(requests))])


def deduplicate_requests(keys: np.ndarray, shards: np.ndarray) -> list[np.ndarray]:
    """Return one index per distinct key, sorted by shard, and the inverse indices for all keys."""
    codes, unique_keys = pd.factorize(keys)
    key_indices = np.empty(len(unique_keys), np.int64)
    key_indices[codes] = np.arange(len(keys))
    order = argsort_by_shard(shards[key_indices])
    ranks = np.empty(len(key_indices), _reference_dtype(len(key_indices))["request"])
    ranks[order] = np.arange(len(order))
    return [key_indices[order], ranks[codes]]


def _record_offsets(
    rows: pa.RecordBatch | pa.Table, record_dtype: np.dtype
) -> np.ndarray:
    return counts_to_offsets(
        pc.binary_length(rows["packet"]).to_numpy() // record_dtype.itemsize
    )


def build_request_batches(
    requests: pa.RecordBatch,
    record_dtype: np.dtype,
    references: np.ndarray,
    doc_ids: np.ndarray,
) -> list[pa.RecordBatch]:
    """Build the request and document batches for one bundle.

    The first ``doc_id`` is used as the bundle id. A ``doc_id`` must not appear in multiple bundles.
    """
    starts = np.flatnonzero(run_start_mask(doc_ids))
    doc_ids = doc_ids[starts]
    documents = {
        name: pa.repeat(b"", len(starts)) for name in requests.column_names
    } | {
        "shard": requests["shard"].take(
            mix(doc_ids.view(np.uint64)) % max(len(requests), 1)
        ),
        "packet": to_binary_array(
            references.view(np.uint8),
            np.append(starts, len(references)) * references.itemsize,
        ),
    }

    def add_request_tag(
        batch: pa.RecordBatch, **overrides: np.ndarray
    ) -> pa.RecordBatch:
        fields = (
            dict.fromkeys(["first", "doc_id"], pa.nulls(len(batch), pa.int64()))
            | overrides
        )
        return batch.append_column(
            "ticket", to_struct_array(bundle=doc_ids[:1].repeat(len(batch)), **fields)
        )

    return [
        add_request_tag(requests, first=_record_offsets(requests, record_dtype)[:-1]),
        add_request_tag(pa.record_batch(documents), doc_id=doc_ids),
    ]


def build_responses(
    rows: pa.Table,
    record_dtype: np.dtype,
    lookup_fn: Callable[[pa.Table], Sequence[np.ndarray]],
) -> pa.Table:
    """Convert a shard's rows to ``RESPONSE_SCHEMA``.

    ``lookup_fn`` returns the value columns for the requests. Document rows are passed through.
    """
    tags = pa.Table.from_struct_array(rows["ticket"])
    is_request = tags["doc_id"].is_null()
    is_document = tags["doc_id"].is_valid()
    requests = rows.filter(is_request)
    values = np.column_stack(lookup_fn(requests))
    offsets = (
        _record_offsets(requests, record_dtype) * values.itemsize * values.shape[1]
    )
    packets = to_binary_array(values.ravel().view(np.uint8), offsets)
    documents = tags.append_column("packet", rows["packet"]).filter(is_document)
    responses = tags.filter(is_request).append_column("packet", packets)
    return pa.concat_tables([responses, documents], promote_options="permissive")


def sum_by_document(responses_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum the looked-up values, returning one row per document that made a request."""
    value_dtype = np.dtype([(name, "<f8") for name in value_cols])

    def aggregate_bundle(rows: pa.Table) -> pa.Table:
        documents = rows.filter(rows["doc_id"].is_valid())
        responses = rows.take(
            pc.sort_indices(rows["first"])[: len(rows) - len(documents)]
        )
        columns = unpack(responses, value_dtype)
        ref_dtype = _reference_dtype(len(columns[0]))
        (references,), starts = (
            unpack(documents, ref_dtype),
            _record_offsets(documents, ref_dtype)[:-1],
        )
        sums = [np.add.reduceat(values.take(references), starts) for values in columns]
        return pa.table([documents["doc_id"], *sums], ["doc_id", *value_cols])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in value_cols)])
    return responses_df.groupBy("bundle").applyInArrow(aggregate_bundle, schema)
