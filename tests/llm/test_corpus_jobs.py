"""Test the jobs on the sample corpus and the pipeline on a corpus with known expected results."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text
from tests.support import assert_matches_sql, create_df, get_sample_folder, started
from tillworks.llm import queries

SAMPLE_SCALE = "sf0.01"


def read_sample_table(name: str) -> pa.Table:
    return pq.read_table(f"{get_sample_folder(SAMPLE_SCALE)}/{name}.parquet")


def toxic_documents_score_higher(result: pa.Table) -> None:
    rows = (
        result.drop_columns("offending")
        .join(read_sample_table("labels"), "doc_id", join_type="inner")
        .to_pylist()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    clean_scores, toxic_scores = (
        [row["score"] for row in rows if row["held_out"] and row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(a > b for a in toxic_scores for b in clean_scores) > 0.85 * len(
        toxic_scores
    ) * len(clean_scores)
    assert sum(score >= 0.7 for score in clean_scores) <= 0.02 * len(clean_scores)


def context_beats_single_words(result: pa.Table) -> None:
    totals = result.to_pandas().groupby("held_out").sum()
    assert set(result["train_tokens"].to_pylist()) == {totals.n_tokens[False]}
    assert totals.n_known[False] == totals.n_tokens[False]
    assert totals.score[True] > totals.base_score[True]


def licenses_are_where_their_names_are(result: pa.Table) -> None:
    license_ids = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    actual = {
        (row["doc_id"], license_id)
        for row in result.to_pylist()
        for license_id in row["licenses"]
    }
    docs = read_sample_table("documents").to_pylist()
    expected = {
        (row["doc_id"], license_ids[name])
        for row in docs
        for name in license_ids
        if name in row["text"]
    }
    assert len(actual ^ expected) <= 0.05 * len(expected)


def every_text_comes_back(result: pa.Table) -> None:
    assert (
        result["round_trip"].to_pylist()
        == [True] * read_sample_table("documents").num_rows
    )


def every_document_is_placed(result: pa.Table) -> None:
    assert (
        result.drop_null()["doc_id"].sort().to_pylist()
        == read_sample_table("documents")["doc_id"].sort().to_pylist()
    )


CHECKS = {
    "toxicity_scores": toxic_documents_score_higher,
    "language_model_scores": context_beats_single_words,
    "document_licenses": licenses_are_where_their_names_are,
    "tokenize_documents": every_text_comes_back,
    "mix_sources": every_document_is_placed,
    "shard_documents": every_document_is_placed,
}
JOBS_WITH_SQL = (
    "archive_pages",
    "near_duplicate_documents",
    "exact_duplicate_documents",
)


@pytest.fixture(scope="module")
def runs(request, spark):
    with started(
        request, vars(queries), spark, get_sample_folder(SAMPLE_SCALE)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    assert assert_matches_sql(
        runs[name].result(), getattr(queries, name), get_sample_folder(SAMPLE_SCALE)
    )


@pytest.mark.parametrize("name", CHECKS)
def test_job_output_passes_quality_check(runs, name):
    CHECKS[name](runs[name].result())


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_text(60, n), "web" if n < 400 else "books" if n < 428 else None)
        for n in range(429)
    ]
    # The insult is a made-up word for this test.
    toxic_rows = [
        (500 + n, f"{generate_text(30, 500 + n)}. You grumkin!", "books")
        for n in range(60)
    ]
    exact_duplicates = [
        (600 + n, text.replace(" ", "\n"), "books")
        for n, text, _ in clean_rows[400:410]
    ]
    near_duplicates = [
        (700 + n, f"{text} tail", "books") for n, text, _ in clean_rows[405:420]
    ]
    labels = [
        (row[0], int(row in toxic_rows)) for row in (clean_rows + toxic_rows)[::2]
    ]
    docs = create_df(
        spark,
        near_duplicates + exact_duplicates + toxic_rows + clean_rows,
        "doc_id long, text string, source string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    rows = result.select(
        "doc_id", queries.load_tokenizer().decode("token_ids"), "source"
    ).collect()
    assert set(map(tuple, rows)) <= set(clean_rows) and len(set(rows)) == len(rows)
    assert Counter(row.source for row in rows) == {"web": 240, "books": 28, None: 1}
