"""Test all operators and stages on null or duplicate IDs, column name conflicts and empty input."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, create_map, lit

from corpus_pipeline import STAGES
from tests.llm.corpora import collect_sorted_by_id, collect_column
from tests.support import create_df, started
from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.fingerprints import fingerprint_documents
from tillworks.llm.frames import deduplicate_by_id
from tillworks.llm.licenses import scan_licenses
from tillworks.llm.mixing import pfair_mix
from tillworks.llm.near_dedup import find_near_duplicates
from tillworks.llm.queries import load_tokenizer, train_toxicity_from_source
from tillworks.llm.sharding import assign_shards, write_shards
from tillworks.llm.suffix_tree import score_texts, train_suffix_tree
from tillworks.llm.toxicity import score_toxicity
from tillworks.llm.warc import read_archive, write_archive

ROWS = [
    (1, "same", "a"),
    (1, "same", "a"),
    (2, "b", None),
    (2, None, "a"),
    (3, None, None),
    (None, "x", "a"),
]
CONFLICTING_COLUMNS = (
    "row count Score slot shard position rank slice plan node size kept digest matches "
    "token_ids fingerprint weight a.b"
)
EVERY_ROW = [1, 1, 2, 2, 3, None]
EVERY_ID = [1, 2, 3]


def archived(docs, folder):
    pages = docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    write_archive(pages, f"{folder}/archive", datetime(2025, 1, 1))
    return read_archive(docs.sparkSession, f"{folder}/archive").withColumnRenamed(
        "page_id", "doc_id"
    )


def stage(name: str):
    return lambda docs, folder: dict(STAGES)[name](docs.sparkSession, docs, folder)


ROW_WISE_OPERATORS = {
    "toxicity": lambda docs, folder: score_toxicity(
        docs, train_toxicity_from_source(docs, folder)
    ),
    "pieces": lambda docs, _: load_tokenizer().encode_verified(docs),
    "shards": lambda docs, folder: write_shards(
        assign_shards(docs, 3), f"{folder}/shards"
    ),
    "fingerprints": lambda docs, _: fingerprint_documents(docs),
    "licenses": lambda docs, _: scan_licenses(docs),
    "toxicity stage": stage("toxicity"),
    "last stage": stage("tokenization"),
}
ID_KEYED_OPERATORS = {
    "archive": archived,
    "mix": lambda docs, _: pfair_mix(docs),
    "suffix tree": lambda docs, _: score_texts(docs, train_suffix_tree(docs)),
    "near duplicates": lambda docs, _: find_near_duplicates(docs),
    "exact duplicates": lambda docs, _: find_exact_duplicates(docs),
    **{
        f"{name} stage": stage(name) for name in ("exact_dedup", "near_dedup", "mixing")
    },
}


def make_edge_case_documents(spark, rows: list):
    docs = create_df(spark, rows, "doc_id long, text string, source string").coalesce(2)
    return docs.withColumns(
        {
            col_name: create_map(lit(1), lit(col_name))
            for col_name in CONFLICTING_COLUMNS.split()
        }
    )


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def runs(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = make_edge_case_documents(spark, request.param)
    labels = [(1, 0), (1, 0), (None, 1), (3, None)] if request.param else []
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    jobs = {
        name: lambda _, path, op=op: op(docs, path)
        for name, op in (ROW_WISE_OPERATORS | ID_KEYED_OPERATORS).items()
    }
    with started(request, jobs, spark, folder) as futures:
        yield docs, bool(request.param), futures


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS | ID_KEYED_OPERATORS)
def test_operator_returns_expected_ids_and_columns(runs, name):
    docs, has_rows, futures = runs
    result = futures[name].result()
    expected_ids = (
        (EVERY_ROW if name in ROW_WISE_OPERATORS else EVERY_ID) if has_rows else []
    )
    assert result["doc_id"].sort().to_pylist() == expected_ids
    assert len(set(map(str.lower, result.column_names))) == result.num_columns
    if name.endswith("stage") and name != "last stage":
        assert result.column_names == docs.columns
        assert all(
            row[col_name] == [(1, col_name)]
            for row in result.to_pylist()
            for col_name in CONFLICTING_COLUMNS.split()
        )


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = collect_sorted_by_id(
        deduplicate_by_id(make_edge_case_documents(spark, ROWS))
    )
    assert [(row["text"], row["source"]) for row in rows] == [
        ("same", "a"),
        ("b", None),
        (None, None),
    ]


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # Intentionally malformed UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff\xe2").cast("string").alias("text")
    )
    assert collect_column(
        load_tokenizer().encode_verified(scan_licenses(docs)).drop("text"), "round_trip"
    ) == [True]
