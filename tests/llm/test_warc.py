import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pointframe.llm import jobs
from pointframe.llm.warc import archive_pages, list_archived_pages, read_warc
from pointframe.llm.warc_format import RecordScanner, encode_record
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    read_input_rows,
    get_physical_plan,
    sorted_rows,
    sorted_values,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic records that mimic the output of third-party WARC writers.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\nX-Note: one\r\n two\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\ncontent-length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def expected_listing(pages):
    payloads = {page_id: (html or "").encode() for page_id, html in sorted(pages)}
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    for page_id, payload in payloads.items():
        type_and_ref = (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def scan_blocks(data, predicate=lambda headers: True):
    scanner = RecordScanner(io.BytesIO(data), 0, len(data))
    return [scanner.block() for _, headers in scanner if predicate(headers)]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_partitioned_reads(spark, tmp_path, compress):
    rng = random.Random(2)
    archive_dir = str(tmp_path / "an archive")
    texts = [
        None,
        "",
        "same",
        "same",
        "same",
        "é🙂\r\n\r\n",
        EXTERNAL_WARC_RECORDS[1].decode() * 50,
        "x" * 3_000_000,
    ]
    texts += [rng.randbytes(rng.randint(1, 3_000)).hex() for _ in range(100)]
    rows = [
        (page_id, [None, "https://a.example/\r\nWARC-Type: x"][page_id % 2], text)
        for page_id, text in enumerate(texts)
    ]
    pages = create_local_dataframe(
        spark, [*rows, rows[9], (None, "u", "no id")], PAGES_SCHEMA
    ).withColumn("payload", lit(1))
    archive_pages(pages, archive_dir, gzip=compress, cut_bytes=5_000)

    assert_same_rows(
        list_archived_pages(spark, archive_dir), expected_listing(enumerate(texts))
    )
    records = read_warc(
        spark, archive_dir, "record_type = 'response'", partition_bytes=40_000
    )
    assert sorted_values(records, "payload") == sorted(
        {(text or "").encode() for text in texts}, key=repr
    )
    assert records.rdd.getNumPartitions() > records.select("file").distinct().count()
    with pytest.raises(FileExistsError):
        archive_pages(pages, archive_dir)


def test_filter_pushdown_preserves_sql_semantics(spark, tmp_path):
    rows = [
        (1, "https://a.example/", "1"),
        (2, "http://b.example/", "22"),
        (3, None, "22"),
        (4, "ftp://c", "1"),
    ]
    archive_pages(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=2,
    )
    unfiltered = read_warc(spark, str(tmp_path), header_columns=["Page-ID"])
    conditions = {
        "not target_uri like 'https%' and record_type in ('response', 'metadata')": [
            "4"
        ],
        "refers_to is null and page_id > '1' and length(payload) = 2": ["3"],
    }
    for condition, expected in conditions.items():
        filtered = read_warc(
            spark, str(tmp_path), condition, header_columns=["Page-ID"]
        )
        assert (
            sorted_values(filtered, "page_id")
            == sorted_values(unfiltered.filter(condition), "page_id")
            == expected
        )
    assert (
        "IsNull(refers_to)" in get_physical_plan(filtered) and unfiltered.count() == 4
    )


@pytest.mark.parametrize("compress", [True, False])
def test_scanner_does_not_read_skipped_blocks(compress):
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    large_record = encode_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(1_000_000), compress
    )
    data = (
        large_record
        + encode_record({"WARC-Type": "metadata"}, b"small", compress)
        + large_record
    )
    scanner = RecordScanner(file := CountingBytesIO(data), 0, len(data))
    assert [
        scanner.block() for _, headers in scanner if headers["warc-type"] == "metadata"
    ] == [b"small"]
    assert file.n_read < 20_000


def test_compressed_records_are_standard_gzip():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert (
        gzip.decompress(
            encode_record({"WARC-Type": "resource", "X": None}, b"hi", True) * 2
        )
        == record * 2
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    records = read_warc(spark, str(tmp_path))
    expected = [
        ("response", {}, "HTTP/1.1 200 OK", b"body"),
        ("warcinfo", {"x-note": "one two"}, None, b"info"),
    ]
    assert_same_rows(
        records.select("record_type", "headers", "http_head", "payload"), expected * 3
    )
    headers_only = read_warc(spark, str(tmp_path / "members.warc.gz"), payloads=False)
    assert sorted_rows(headers_only, "content_length", "payload") == [
        (4, None),
        (23, None),
    ]


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("wanted", [True, False])
def test_truncated_file_raises_error(compress, wanted):
    # Deliberately truncate the record.
    data = encode_record({}, random.Random(1).randbytes(9_000), compress)[:-100]
    with pytest.raises(ValueError, match="ends inside"):
        scan_blocks(data, lambda _: wanted)


def test_error_includes_corrupt_file_name(spark, tmp_path):
    (tmp_path / "bad.warc").write_bytes(b"not an archive\r\n\r\n")
    with pytest.raises(PythonException, match="bad.warc"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("compress", [True, False])
def test_reports_corrupt_records_and_reads_valid_records(spark, tmp_path, compress):
    rng = random.Random(3)
    payloads = [rng.randbytes(1_500_000 if i == 2 else 3_000) for i in range(7)]
    records = [
        encode_record({"WARC-Type": "resource"}, payload, compress)
        for payload in payloads
    ]
    # Deliberately corrupt the first bytes of two records, truncate the last and, for gzip, zero one checksum.
    corrupt_records = {i: b"?" * 5 + records[i][5:] for i in (0, 2)} | {
        6: records[6][:-100]
    }
    if compress:
        corrupt_records[4] = records[4][:-8] + bytes(8)
    records = [corrupt_records.get(i, record) for i, record in enumerate(records)]
    (tmp_path / f"crawl.warc{'.gz' * compress}").write_bytes(b"".join(records))

    offsets = [0, *accumulate(map(len, records))]
    valid_rows = [
        (offsets[i], "resource", len(data), data)
        for i, data in enumerate(payloads)
        if i not in corrupt_records
    ]
    error_rows = [
        (offsets[i], "damaged", len(data), None) for i, data in corrupt_records.items()
    ]
    conditions = {
        None: valid_rows + error_rows,
        "record_type = 'resource'": valid_rows,
        "headers.error is not null": error_rows,
    }
    for condition, expected in conditions.items():
        actual = read_warc(spark, str(tmp_path), condition, report_damage=True)
        assert_same_rows(
            actual.select("offset", "record_type", "content_length", "payload"),
            expected,
        )


def test_job_round_trips_all_pages(spark, data_dir):
    pages = [
        (row["page_id"], row["html"]) for row in read_input_rows(data_dir, "pages")
    ]
    assert_same_rows(jobs.archive_round_trip(spark, data_dir), expected_listing(pages))
