"""Test the operators on the large-corpus code path, where no lookup table is small enough to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from millrace.llm import warc
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.suffix_dedup import remove_repeats
from millrace.llm.url_filter import ALLOW, BLOCK, TemplateTree, classify_urls
from millrace.operators import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_rows, make_df


@pytest.fixture(autouse=True)
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def with_extra_columns(df: DataFrame) -> DataFrame:
    return with_colliding_columns(df).withColumn(
        "metadata", create_map(lit("licence"), lit("open"))
    )


def assert_result(result: DataFrame, columns: list[str], expected: list[tuple]) -> None:
    table = result.toArrow()
    assert_rows(table.select(columns), expected)
    assert_colliding_columns_preserved(table)
    assert table["metadata"].to_pylist() == [[("licence", "open")]] * len(expected)


def test_near_dedup_with_skewed_text(spark):
    originals = [(doc_id, generate_prose(80, doc_id)) for doc_id in range(40)]
    duplicates = [(100 + i, originals[0][1]) for i in range(30)]
    near_duplicates = [
        (200 + doc_id, f"{text} More.") for doc_id, text in originals[:20]
    ]
    assert_result(
        drop_near_duplicates(
            with_extra_columns(
                documents(spark, originals + duplicates + near_duplicates)
            )
        ),
        ["doc_id", "text"],
        originals,
    )


def test_remove_repeats_with_heavily_duplicated_row(spark):
    shared = generate_prose(30, "shared")
    result = remove_repeats(
        with_extra_columns(
            documents(spark, [(1, shared), (3, None), *[(2, f"<{shared}>")] * 90])
        )
    )
    assert_result(
        result, ["doc_id", "text"], [(1, shared), (3, None), *[(2, "<>")] * 90]
    )


def test_classify_urls_with_skewed_host(spark):
    sections = {"tag": BLOCK, "news": ALLOW}
    expected = [
        (f"http://a.example/{name}/{n}", verdict)
        for name, verdict in sections.items()
        for n in range(60)
    ]
    pages = make_df(spark, expected, "url string, label string").withColumn(
        "is_junk", col("label") == BLOCK
    )
    urls = pages.select("url").union(make_df(spark, [(None,)], "url string"))
    classified_df = classify_urls(with_extra_columns(urls), TemplateTree.fit(pages))
    assert_result(classified_df, ["url", "verdict"], [*expected, (None, ALLOW)])


def test_warc_revisits_with_skewed_payload(spark, tmp_path):
    pages = [
        (
            page_id,
            f"http://a.example/{page_id}",
            generate_prose(30, page_id if page_id % 2 else "busy"),
        )
        for page_id in range(120)
    ]
    warc.write_archives(
        with_extra_columns(
            make_df(spark, pages, "page_id bigint, url string, html string")
        ),
        str(tmp_path),
    )
    index = warc.index_records(warc.read_archives(spark, str(tmp_path)))
    expected = [
        (page_id, None if page_id % 2 or page_id == 0 else 0) for page_id in range(120)
    ]
    assert_rows(index.select("page_id", "refers_to"), expected)
