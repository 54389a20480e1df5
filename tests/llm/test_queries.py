"""Test the corpus queries and pipeline on sample data and empty tables."""

import inspect

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.tables import SCHEMAS
from millrace.sources.scratch import materialize
from millrace.sql import has_statement
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    generate_prose,
    with_colliding_columns,
    words,
)
from tests.support import add_parquet_file, make_df, collect_rows, sample_data_path

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}
ROW_PRESERVING_QUERIES = {
    "document_shards": "documents",
    "quality_scores": "documents",
    "token_round_trip": "documents",
    "url_verdicts": "pages",
}

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_matches_sql(spark, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_data_path("sf0.001")),
        sample_data_path("sf0.001"),
        name,
    )


@pytest.mark.parametrize(("name", "table"), ROW_PRESERVING_QUERIES.items())
def test_returns_one_row_per_input_row(spark, name, table):
    ids = pq.read_table(f"{sample_data_path('sf0.001')}/{table}.parquet").select([0])
    assert collect_rows(
        QUERIES[name](spark, sample_data_path("sf0.001")).toArrow().select([0])
    ) == collect_rows(ids)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_handles_empty_tables(spark, tmp_path, query):
    for name in SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_removes_only_targeted_content(spark, tmp_path):
    passage, texts = generate_prose(60, "passage"), {
        doc_id: generate_prose(150, doc_id) for doc_id in range(40)
    }
    texts |= {
        40: f"{texts[0][:80]}\n{passage}\nOne end.",
        41: f"Another start: {passage} Another end.",
    }
    texts |= {42: generate_prose(30_000, "long"), None: generate_prose(50, "no id")}
    # Synthetic low-quality documents for the quality filter to drop.
    junk_texts = {
        50: None,
        51: "",
        **{52 + n: "$$$ ".join(words(80, n)) for n in range(6)},
    }
    rows = [
        *texts.items(),
        *junk_texts.items(),
        (60, texts[1].lower()),
        (61, texts[2] + " More."),
        (3, texts[3]),
    ]
    rows = [(doc_id, text, None, "test", None) for doc_id, text in rows]
    docs = with_colliding_columns(make_df(spark, rows, SCHEMAS["documents"]))
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.toArrow())

    deduped_ids = [*(doc_id for doc_id in texts if doc_id != 1), 60]
    expected_ids = [[*texts, 60, 61, 3], [*deduped_ids, 61], deduped_ids, deduped_ids]
    assert [
        sorted(result["doc_id"].to_pylist(), key=str) for result in results[:4]
    ] == [sorted(ids, key=str) for ids in expected_ids]
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in results[3].to_pylist()
    }
    expected_texts = texts | {41: "Another start:  Another end.", 60: texts[1].lower()}
    assert actual == {
        doc_id: (expected_texts[doc_id], len(expected_texts[doc_id]))
        for doc_id in deduped_ids
    }
    assert_colliding_columns_preserved(results[3])

    add_parquet_file(tmp_path / "documents.parquet", rows, SCHEMAS["documents"])
    assert set(results[4]["doc_id"].to_pylist()) == set(deduped_ids)
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == collect_rows(
        results[4]
    )
