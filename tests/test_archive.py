"""Tests for decoding and replaying a log archive, checked against a plain Python reference."""

from millrace.plans.logs.archive import read_records
from millrace.plans.logs.replay import replay, replay_archive
from millrace.sources.saved_table import read_table
from millrace.sources.tables import table_path
from tests import brute_force
from tests.odd_tables import odd_tables
from tests.support import assert_rows


def expected_decoded_archive():
    for offset, topic, shard, ts, *raw in set(odd_tables()["log_archive"]):
        decoded = [data and data.decode(errors="replace") for data in raw]
        yield topic, shard, offset, ts, *decoded, any(
            data and text.encode() != data for data, text in zip(raw, decoded)
        )


def expected_replay_output():
    def get_key_value_pairs(topic):
        return [row[4:6] for row in expected_decoded_archive() if row[0] == topic]

    for key, value in get_key_value_pairs("text-input"):
        text = brute_force.clean(value)
        yield (
            ("text-dead-letter", key, "Message rejeté")
            if brute_force.reason(text)
            else ("text-clean", key, text)
        )
    for station, line in brute_force.published_averages(
        [value for _, value in get_key_value_pairs("weather-data")]
    ).items():
        yield "station-averages", station, line
    for (_, key), count in brute_force.click_counts(
        get_key_value_pairs("clicks")
    ).items():
        yield "click-counts", key, str(count)


def test_read_records_decodes_archive(spark, odd_dir):
    assert_rows(read_records(spark, odd_dir), expected_decoded_archive())


def test_replay_archive_matches_reference(spark, odd_dir):
    assert_rows(replay_archive(spark, odd_dir), expected_replay_output())


def test_replay_overwrites_previous_output_and_counts_unknown_topic_records(
    spark, odd_dir, tmp_path
):
    unknown_counts = [
        replay(spark, table_path(odd_dir, "log_archive"), tmp_path) for _ in range(2)
    ]
    assert (
        unknown_counts
        == [sum(row[0] == "Clicks" for row in expected_decoded_archive())] * 2
    )
    assert_rows(read_table(spark, tmp_path), expected_replay_output())
    assert len(list(tmp_path.glob("topic=*"))) == 4
