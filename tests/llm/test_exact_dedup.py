import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when

from millrace.llm import exact_dedup
from millrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_colliding_columns,
)
from tests.support import assert_rows

TEXTS = ["Hot", "hOT"] * 60 + [f"text {number % 70}" for number in range(100)]
TEXTS += [
    None,
    "",
    " ",
    "É",
    "é",
    "Éa",
    "ÉA",
    "\u212a",
    "k",
    "x" * 2_000_000,
    "X" * 2_000_000,
]


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_results_are_independent_of_detected_heavy_hitters(spark, capsys, counters):
    normalized = [(text or "").encode().lower() for text in TEXTS]
    group_sizes = Counter(normalized)
    last_ids = {text: doc_id for doc_id, text in enumerate(normalized)}
    result = find_exact_duplicates(
        with_colliding_columns(documents(spark, enumerate(TEXTS))), counters=counters
    )
    assert_no_python_udfs(result, capsys)
    digests = [hashlib.sha256(text).hexdigest() for text in normalized]
    assert_rows(
        result,
        [
            (n, last_ids[text], group_sizes[text], n == last_ids[text], digests[n])
            for n, text in enumerate(normalized)
        ],
    )


def test_misra_gries_is_bounded_and_finds_all_heavy_hitters(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_COUNTER", 25)
    id_col = col("id")
    item = (
        when(id_col % 100 < 21, -1)
        .when(id_col > 7_000, -2)
        .otherwise(floor(id_col / 30))
    )
    candidates = [
        row.item
        for row in misra_gries(
            spark.range(10_000, numPartitions=4), item, counters=4
        ).collect()
    ]
    assert len(candidates) <= 4 and {-1, -2} <= set(candidates)


@pytest.mark.parametrize("counters", [1, 4096])
def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(
    spark, capsys, counters
):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (4, ""),
        (4, "c"),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    expected = [(2, "A"), (None, "b"), (4, ""), (4, "c")]
    flagged_df = find_exact_duplicates(docs, counters=counters)
    assert_rows(
        flagged_df.filter("kept").select("doc_id", "group_size"),
        [(2, 4), (None, 2), (4, 2), (4, 1)],
    )
    result = drop_exact_duplicates(docs, counters=counters)
    assert_no_python_udfs(result, capsys)
    assert_rows(result.select("doc_id", "text"), expected)
    assert_colliding_columns_preserved(result.toArrow())
