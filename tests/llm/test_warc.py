import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from pitchmart.llm.warc import read_warc, write_warc
from tests.llm.samples import random_text
from tests.support import collect_multiset, collect_tuples


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in Path(archive_dir).glob("*.warc.gz")
    }


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_round_trip_preserves_edge_case_pages(spark, either_size, tmp_path):
    # The first page's payload mimics a record boundary, and its URL mimics a WARC header.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\n"
    long_page = "long " * 500_000
    rows = [
        (1, "http://a.example/\r\nWARC-Type: x", fake_boundary),
        (-(2**62), None, fake_boundary),
        (None, "u", fake_boundary),
    ]
    rows += [
        (3, "u", None),
        (2**62, "u", ""),
        (7, "u", long_page),
        (7, "u", long_page),
        (3, "u", "same id"),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        pages(spark, rows).withColumns({"shard": lit("x"), "digest": lit("x")}),
        archive_dir,
    )
    records_df = read_warc(spark, archive_dir)
    assert collect_multiset(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
        )
    ) == {
        (1, "response", None, 16, digest(fake_boundary)): 1,
        (-(2**62), "revisit", 1, 16, digest(fake_boundary)): 1,
        (None, "revisit", 1, 16, digest(fake_boundary)): 1,
        (3, "revisit", 2**62, 0, digest("")): 1,
        (2**62, "response", None, 0, digest("")): 1,
        (7, "response", None, len(long_page), digest(long_page)): 2,
        (3, "response", None, 7, digest("same id")): 1,
    }
    records = records_df.collect()
    assert len({record.record_id for record in records}) == len(rows)
    assert {record.payload and record.payload.decode() for record in records} == {
        None,
        b"",
        fake_boundary,
        long_page,
        "same id",
    }


def test_files_are_sorted_size_limited_and_independent_of_input_partitioning(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        (page_id, f"http://a.example/{page_id}", random_text(rng, 150))
        for page_id in rng.sample(range(5000), 600)
    ]
    write_warc(
        pages(spark, rows).repartition(5), str(tmp_path / "second"), file_bytes=40_000
    )
    manifest = sorted(
        write_warc(
            pages(spark, rows[::-1]), str(tmp_path / "first"), file_bytes=40_000
        ).collect()
    )
    warc_files = read_warc_files(tmp_path / "first")
    assert warc_files == read_warc_files(tmp_path / "second")
    assert {entry.file: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest()
        for name, content in warc_files.items()
    }
    files_per_shard = Counter(name.split("-")[0] for name in warc_files)
    assert (
        len(files_per_shard) > 1
        and max(files_per_shard.values()) > 1
        and max(map(len, warc_files.values())) <= 40_000
    )
    id_bounds = [
        bound
        for entry in manifest
        for bound in (entry.first_page_id, entry.last_page_id)
    ]
    assert id_bounds == sorted(id_bounds) and sum(
        entry.records for entry in manifest
    ) == len(rows)
    assert not list(tmp_path.rglob("*.open"))


def test_revisit_references_response_and_small_payloads_are_not_deduplicated(
    spark, output_dir
):
    write_warc(
        pages(spark, [(1, "u", "abc"), (2, "v", "abc"), (3, "w", "x"), (4, "w", "x")]),
        output_dir,
        10**6,
        2,
    )
    records = sorted(read_warc(spark, output_dir).collect())
    assert [record.record_type for record in records] == [
        "revisit",
        "response",
        "response",
        "response",
    ]
    (content,) = read_warc_files(output_dir).values()
    expected_headers = (
        f"WARC-Refers-To: {records[1].record_id}\r\nWARC-Refers-To-Target-URI: v\r\n"
    )
    assert expected_headers in gzip.decompress(content).decode()


def test_archive_is_uncommitted_until_manifest_exists(spark, output_dir):
    pages_df = pages(spark, [(1, "u", "page")])
    with mock.patch(
        "pitchmart.storage.files.rename", side_effect=OSError("simulated stop")
    ), pytest.raises(OSError):
        write_warc(pages_df, output_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, output_dir)
    write_warc(pages_df, output_dir)
    assert read_warc(spark, output_dir).count() == len(read_warc_files(output_dir)) == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_read_detects_corrupted_file(spark, output_dir):
    write_warc(pages(spark, [(1, "u", "the payload")]), output_dir)
    ((name, content),) = read_warc_files(output_dir).items()
    # Deliberately corrupt the archive.
    Path(output_dir, name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"the pay", b"thy pay"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, output_dir).collect()


def test_empty_input_produces_empty_archive(spark, output_dir):
    assert (
        collect_tuples(write_warc(pages(spark, []), output_dir))
        == collect_tuples(read_warc(spark, output_dir))
        == []
    )
