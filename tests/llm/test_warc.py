"""WARC round-trip tests using the library reader and the standard gzip module. File corruption is simulated."""

import base64
import gzip
import hashlib
import random
import re
from dataclasses import replace

import pytest

from rollmark.llm.warc import (
    ArchiveSettings,
    read_archive,
    resolve_revisits,
    write_archive,
)
from rollmark.session import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import random_text, with_clashing_columns

SETTINGS = ArchiveSettings(file_bytes=6000, min_shards=3)
RNG = random.Random(1)
PAGES = [
    (i, f"http://a.example/{i}", random_text(RNG, 150) if i % 3 else "same")
    for i in range(60)
]
EDGE_CASE_PAGES = [
    (70, None, None),
    (71, "http://a.example/é x\r\nWARC-Type: forged", ""),
    (72, "", "WARC/1.1\r\n\r\n\0\U0001f600"),
    (73, "http://long.example/", random_text(RNG, 30_000)),
    *[(74, "http://twice.example/", "twice")] * 2,
    (74, "http://twice.example/", "other"),
    (None, "http://nameless.example/", "same"),
    (None, None, "nameless"),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def read_archives(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(spark, tmp_path):
    archive_dir = tmp_path / "an archive [1]"
    write_archive(
        make_pages_df(spark, PAGES + EDGE_CASE_PAGES), str(archive_dir), SETTINGS
    )
    refers_to = [
        57 if html == "same" and page_id != 57 else None for page_id, _, html in PAGES
    ]
    refers_to += [71, None, None, None, None, 74, None, 57, None]
    expected = []
    for (page_id, _, html), original_id in zip(
        PAGES + EDGE_CASE_PAGES, refers_to, strict=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                payload,
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    records_df = resolve_revisits(read_archive(spark, str(archive_dir)))
    assert_rows(
        records_df.select(
            "page_id", "payload", "payload_digest", "record_type", "refers_to"
        ),
        expected,
    )
    assert records_df.select("record_id").distinct().count() == len(expected)


def test_files_are_sorted_size_limited_and_identical_after_interrupted_run(
    spark, tmp_path, settings
):
    manifest_df = write_archive(
        make_pages_df(spark, PAGES), str(tmp_path / "first"), SETTINGS
    )
    files = read_archives(tmp_path / "first")
    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert_rows(manifest_df.drop("n_records"), expected_manifest)
    assert (
        len(files) > SETTINGS.min_shards
        and max(map(len, files.values())) <= SETTINGS.file_bytes
    )
    assert list(
        map(
            int,
            re.findall(rb"Page-ID: (\d+)", gzip.decompress(b"".join(files.values()))),
        )
    ) == list(range(60))

    retry_dir = tmp_path / "second"
    retry_dir.mkdir()
    (retry_dir / next(iter(files))).write_bytes(b"left by a stopped run")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(retry_dir))
    with settings({"spark.sql.shuffle.partitions": 2}):
        write_archive(
            make_pages_df(spark, PAGES[::-1]).repartition(5), str(retry_dir), SETTINGS
        )
    assert read_archives(retry_dir) == files
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, PAGES), str(retry_dir), SETTINGS)


def test_small_payloads_are_not_deduplicated_and_error_names_corrupt_file(
    spark, tmp_path
):
    write_archive(
        make_pages_df(spark, PAGES),
        str(tmp_path),
        replace(SETTINGS, min_revisit_bytes=5),
    )
    assert_rows(
        read_archive(spark, str(tmp_path)).groupBy("record_type").count(),
        [("response", 60)],
    )
    name, content = read_archives(tmp_path).popitem()
    (tmp_path / name).write_bytes(content[:-20])
    with pytest.raises(Exception, match=f"{name} is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archive(spark, str(tmp_path))).isEmpty()
