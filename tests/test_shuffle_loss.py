"""Test that queries that sample, write or keep state return the same rows after shuffle output is lost."""

import pytest

from millrace.catalog import all_queries
from tests.shuffle_loss import assert_recovers_from_shuffle_loss
from tests.support import sample_data_path


@pytest.mark.parametrize(
    "name", ["running_counts", "counts_as_of", "write_records", "click_counter_job"]
)
def test_recovers_from_lost_shuffle_output(spark, name):
    assert_recovers_from_shuffle_loss(
        spark, all_queries()[name], sample_data_path("sf0.001")
    )
