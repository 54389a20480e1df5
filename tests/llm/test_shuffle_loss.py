"""Test that every corpus operator that shuffles returns the same rows after shuffle output is lost."""

import pytest

from millrace.llm import packing, queries
from tests.shuffle_loss import assert_recovers_from_shuffle_loss
from tests.support import sample_data_path

SHUFFLE_QUERIES = [
    queries.nearest_vectors,
    queries.document_shards,
    queries.exact_copies,
    queries.packed_pieces,
    queries.archived_pages,
    queries.repeated_passages,
    queries.quality_scores,
    queries.url_verdicts,
    queries.near_copies,
]


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_recovers_from_shuffle_loss(spark, monkeypatch, query):
    monkeypatch.setattr(packing, "MIN_DOCUMENTS_PER_STREAM", 4)
    assert_recovers_from_shuffle_loss(spark, query, sample_data_path("sf0.001"))
