import pytest

from millrace import cli
from millrace.llm import commands
from tests.support import collect_rows, sample_data_path


@pytest.fixture
def run(spark, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_commands(*command_lines):
        for command_line in command_lines:
            assert (
                commands.main(
                    command_line.format(
                        data=sample_data_path("sf0.001"), out=tmp_path
                    ).split()
                )
                == 0
            )
        return spark.read.parquet(f"{tmp_path}/result")

    return run_commands


def test_documents_round_trip_through_sharded_sequences(spark, run, tmp_path):
    result = run(
        "filter-quality --docs {data}/documents.parquet --model {out}/model.json --train --save {out}/clean",
        "drop-copies --docs {out}/clean --save {out}/distinct",
        "pack --docs {out}/distinct --end-id 50256 --capacity 16384 --save {out}/sequences",
        "shard --source {out}/sequences --key sequence_id --shards 3 --output {out}/shards",
        "decode --tokens {out}/shards --save {out}/result",
    )
    decoded_texts = [
        text
        for row in result.collect()
        for text in row.text.split("<|endoftext|>")[:-1]
    ]
    assert sorted(decoded_texts) == sorted(
        row.text for row in spark.read.parquet(f"{tmp_path}/distinct").collect()
    )


def test_pages_round_trip_through_warc_archives(spark, run):
    result = run(
        "write-warc --pages {data}/pages.parquet --archives {out}/crawl --crawled 2025-06-02",
        "read-warc --archives {out}/crawl --save {out}/result",
    )
    pages = spark.read.parquet(f"{sample_data_path('sf0.001')}/pages.parquet")
    assert collect_rows(
        result.selectExpr("page_id", "url", "string(payload)")
    ) == collect_rows(pages)
