import gzip
import hashlib

import pytest

from millrace.errors import NotReady, OutputConflict, SourceError
from millrace.llm import warc
from millrace.llm.warc import (
    index_records,
    read_archives,
    read_manifest,
    write_archives,
)
from tests.llm.support import generate_prose, with_colliding_columns
from tests.support import assert_rows, make_df

# All pages are synthetic test data, including those that mimic WARC headers or try to break the format.
COMMON = generate_prose(60, "common")
FORGED = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [
    (
        n,
        f"https://site.test/{n * 37 % 200:03d}",
        generate_prose(90, n) if n % 3 else COMMON,
    )
    for n in range(1, 200)
]
PAGES += [
    (200, None, None),
    (201, "", ""),
    (202, "https://a.test/é b\r\nPage-ID: 1", FORGED),
    (None, None, COMMON),
]
PAGES += [
    (203, "u", "é" * 50),
    (204, "u", "é" * 50),
    (205, "v", "x" * 99),
    (206, "v", "x" * 99),
]
PAGES += [
    (207, "w", "twice " * 30),
    (207, "w", "twice " * 30),
    (208, "y" * 5000, generate_prose(300_000, "long")),
]
FILE_BYTES = 8_000


def write(spark, output_dir, rows=PAGES, partitions=3):
    pages = with_colliding_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    ).repartition(partitions)
    return write_archives(pages, str(output_dir), shards=4, file_bytes=FILE_BYTES)


def read_file_contents(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "with space"
    write(spark, path)
    return path


def test_round_trip_with_revisits(spark, folder):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: page[0] or 999):
        payload = (html or "").encode()
        refers_to = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page_id)
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if refers_to else "response",
                refers_to,
            )
        )
    assert_rows(index_records(read_archives(spark, str(folder))), expected)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, folder):
    files = read_file_contents(folder)
    manifest = read_manifest(spark, str(folder)).orderBy("file").collect()
    assert [(entry.file, entry.bytes, entry.sha256) for entry in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in sorted(files.items())
    ]
    assert {entry.shard for entry in manifest} == {0, 1, 2, 3} and len(manifest) > 12
    assert all(entry.bytes <= FILE_BYTES or entry.records == 1 for entry in manifest)
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )

    records = [
        record
        for entry in manifest
        for record in warc._read_archive_file(
            folder.as_uri(), entry.file, entry.records
        )
    ]
    urls = [record["url"] for record in records]
    assert urls == sorted(urls) and urls[2:4] == [
        "about:blank",
        "https://a.test/é%20b%0D%0APage-ID:%201",
    ]
    assert len({record["record_id"] for record in records}) == len(PAGES)


def test_rerun_after_crash_writes_identical_bytes(spark, folder, tmp_path):
    name, data = min(read_file_contents(folder).items())
    (tmp_path / name).write_bytes(data)
    (tmp_path / ".writing-lost").write_bytes(data[:100])
    with pytest.raises(NotReady):
        read_archives(spark, str(tmp_path))
    write(spark, tmp_path, PAGES[::-1], partitions=7)
    assert read_file_contents(tmp_path) == read_file_contents(folder) | {
        ".writing-lost": data[:100]
    }
    assert read_archives(spark, str(tmp_path)).count() == len(PAGES)


def test_committed_archives_are_not_overwritten(spark, folder):
    with pytest.raises(OutputConflict):
        write(spark, folder)


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data.replace(b"200 OK", b"404 No"),
        lambda data: data[: data.rindex(b"WARC/1.1")],
    ],
)
def test_detects_corrupt_or_truncated_archive(spark, folder, tmp_path, damage):
    entry = read_manifest(spark, str(folder)).filter("shard = 1").first()
    (tmp_path / entry.file).write_bytes(
        gzip.compress(damage(gzip.decompress((folder / entry.file).read_bytes())))
    )
    with pytest.raises(SourceError):
        list(warc._read_archive_file(tmp_path.as_uri(), entry.file, entry.records))
