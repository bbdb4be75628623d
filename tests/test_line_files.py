"""Tests for reading and writing line protocol files. The corrupt files are synthetic test data."""

import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring, substring_index

import pointframe as pf
from pointframe.operators.parse import UNREADABLE_FILE_MESSAGE
from pointframe.sources.line_scanner import line_blocks
from tests import brute_force
from tests.awkward_inputs import EdgeCaseTables
from tests.helpers import assert_same_rows, make_lines, sorted_rows

FRAGMENTS = [
    "m v=1",
    "m v=1\n" * 5,
    'm s="',
    '"',
    "\n",
    "\n",
    "\\",
    ",x=2",
    " 5",
    "\r",
    "é",
    'm,t=" v=1',
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    st.sampled_from([1, 1, 7, 40]),
)
def test_line_splitting_is_independent_of_block_size(text, block_bytes):
    blocks = line_blocks(io.BytesIO(text.encode()), block_bytes)
    assert [line.decode() for block in blocks for line in block] == brute_force.split(
        text
    )


@pytest.mark.parametrize("ending", ["", 'm s="other"'])
def test_unmatched_quote_does_not_buffer_entire_file(ending):
    text = 'm s="stray\n' + "m v=1\n" * 10_000 + ending
    blocks = list(
        line_blocks(gzip.open(io.BytesIO(gzip.compress(text.encode()))), block_bytes=60)
    )
    assert [line.decode() for block in blocks for line in block] == text.splitlines()
    assert max(map(len, blocks)) < 1_000


@pytest.mark.parametrize("range_bytes", [150, 1_000_000])
def test_read_lines_is_independent_of_file_split_size(spark, tmp_path, range_bytes):
    generator = EdgeCaseTables(4)
    text = "\n".join(generator.line() for _ in range(150)).encode()
    files = {
        "mixed é 100%.txt": text,
        "zipped-without-suffix": gzip.compress(text),
        "plain.gz": b"m v=1\n\n" * 60,
        "one-long-string": b'm s="' + b"m v=1\n" * 70 + b'"\nm v=2',
        "broken-late": text + b"\n\xff\n" + text,
        "cut": gzip.compress(text)[:-9],
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    file_name = substring_index("file", "/", -1)
    lines = pf.read_lines(spark, str(tmp_path), range_bytes=range_bytes).withColumn(
        "file", file_name
    )
    assert_same_rows(
        lines,
        [
            (name, *line)
            for name in files
            for line in brute_force.file_lines(files[name])
        ],
    )


def test_splits_on_every_line_feed_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "lines").write_bytes(b'm s="a\n\nb"\r\nm v=1')
    lines = pf.read_lines(spark, str(tmp_path), multiline=False, range_bytes=4)
    assert sorted_rows(lines, "line_number", "line") == [
        (1, 'm s="a'),
        (3, 'b"\r'),
        (4, "m v=1"),
    ]


@pytest.mark.parametrize("zipped", [False, True])
def test_write_lines_preserves_content_and_skips_empty_records(spark, tmp_path, zipped):
    pf.write_lines(
        make_lines(spark, ["é\r", None, "", "a\nb"]).coalesce(1), str(tmp_path), zipped
    )
    (file,) = tmp_path.glob("part-*")
    assert (gzip.decompress if zipped else bytes)(
        file.read_bytes()
    ).decode() == "é\r\na\nb\n"


def test_byte_order_mark_is_preserved(spark, tmp_path):
    pf.write_lines(make_lines(spark, ["\ufeffm v=1"]), str(tmp_path))
    for multiline in (True, False):
        assert sorted_rows(pf.read_lines(spark, str(tmp_path), multiline), "line") == [
            ("\ufeffm v=1",)
        ]


def test_directory_ingestion_quarantines_unreadable_files(
    spark, database, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("uploads")
    (input_dir / "1").write_bytes(
        gzip.compress(b'm s="a\nb" 1\n\nm s="open 2\nm s=3 3')
    )
    (input_dir / "2").write_bytes(b'm s="lost" 4\n\xff')
    rejects = pf.ingest_files(spark, str(input_dir), database, "ms")
    assert sorted_rows(pf.scan_measurement(spark, database, "m"), "s", "time_ns") == [
        ("a\nb", 1_000_000)
    ]
    rejected_rows = sorted_rows(
        rejects, substring("file", -1, 1), "line_number", "line"
    )
    assert rejected_rows == [
        ("1", 3, 'm s="open 2'),
        ("1", 4, "m s=3 3"),
        ("2", 0, None),
    ]
    assert (
        rejects.filter("line IS NULL").first().error_message == UNREADABLE_FILE_MESSAGE
    )


@pytest.mark.parametrize("range_bytes", [None, 4])
def test_reads_hidden_files_but_skips_spark_metadata_files(
    spark, tmp_path, range_bytes
):
    pf.write_lines(make_lines(spark, ["written"]), str(tmp_path))
    (tmp_path / "_more").mkdir()
    for name in ("_b.lp", ".c", "_more/d"):
        (tmp_path / name).write_text(f"in {name}")
    lines = pf.read_lines(
        spark,
        str(tmp_path),
        True,
        range_bytes,
        lambda files: files.selectExpr("*", "7 AS n"),
    )
    assert sorted_rows(lines, "line", "n") == [
        ("in .c", 7),
        ("in _b.lp", 7),
        ("in _more/d", 7),
        ("written", 7),
    ]


def test_write_lines_rejects_non_empty_directory_unless_appending(spark, tmp_path):
    lines = make_lines(spark, ["a"])
    pf.write_lines(lines, str(tmp_path))
    with pytest.raises(FileExistsError):
        pf.write_lines(lines, str(tmp_path))
    pf.write_lines(lines, str(tmp_path), append=True)
    assert sorted_rows(pf.read_lines(spark, str(tmp_path)), "line") == [("a",), ("a",)]
