"""The ``warc`` Spark data source for reading and writing web archives.

Partition planning packs small files together and splits large files at the record offsets that the
writer stores in a sidecar file. Filters on header columns are pushed down and evaluated as soon as
a record's headers are parsed, so the payloads of filtered-out records are never decoded.
"""

import io
import operator
import uuid
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pointframe.llm.warc_format import (
    RecordScanner,
    encode_record,
    join_http,
    find_next_record_offset,
    split_http,
)

# Standard WARC headers exposed as dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
# Record type of the placeholder row emitted for a corrupt byte range.
DAMAGED = "damaged"
_LOCATION_COLUMNS = "content_length bigint, file string, offset bigint"
_CONTENT_COLUMNS = "headers map<string, string>, http_head string, payload binary"

_SUFFIXES = (".warc", ".warc.gz")
_CUTS_SUFFIX = ".cuts"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024
_ROWS_AT_ONCE = 256
_PARTITION_BYTES = 128 << 20
_FILE_BYTES = 1 << 30
_CUT_BYTES = 4 << 20
# Estimated cost of opening a file, which bounds the number of small files per partition.
_OPEN_COST_BYTES = 256 << 10

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

# Evaluates a record's header columns with SQL three-valued logic: True, False, or None for unknown.
Predicate = Callable[[dict], bool | None]


class FileRange(NamedTuple):
    """A byte range of a file, aligned to record boundaries."""

    path: str
    start: int
    end: int


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The files staged by one task attempt, which stay hidden until the job commits."""

    names: list[str]


class WarcDataSource(ds.DataSource):
    """WARC data source backed by ``pyarrow.fs``. See ``read_warc`` and ``write_warc`` for the options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            [
                *(f"`{name}` string" for name in self._header_columns()),
                _LOCATION_COLUMNS,
                _CONTENT_COLUMNS,
            ]
        )

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(self.options, self._header_columns(), schema)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives can be added to a folder, but not overwritten")
        return WarcWriter(self.options, self._header_columns())

    def _header_columns(self) -> dict[str, str]:
        extra_headers = filter(None, self.options.get("header_columns", "").split(","))
        return HEADER_COLUMNS | {
            header.lower().replace("-", "_"): header for header in extra_headers
        }


class WarcReader(ds.DataSourceReader):
    """Groups file ranges into partitions and scans them with the filters pushed down by Spark."""

    def __init__(
        self,
        options: Mapping[str, str],
        header_columns: Mapping[str, str],
        schema: StructType,
    ):
        self._filesystem, self._root = fs.FileSystem.from_uri(options["path"])
        self._partition_bytes = int(options.get("partition_bytes", _PARTITION_BYTES))
        self._with_payloads = options.get("payloads", "true").lower() == "true"
        self._report_damage = options.get("report_damage", "false").lower() == "true"
        self._header_columns = {
            column: header.lower() for column, header in header_columns.items()
        }
        self._schema = to_arrow_schema(schema)
        self._predicates: list[Predicate] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        pushdown_columns = {*self._header_columns, "content_length", "file", "offset"}
        predicates = [
            _as_predicate(condition, pushdown_columns) for condition in filters
        ]
        self._predicates = list(filter(None, predicates))
        return [
            condition
            for condition, predicate in zip(filters, predicates, strict=True)
            if predicate is None
        ]

    def partitions(self) -> list[ds.InputPartition]:
        groups, group_bytes = [[]], 0
        for file_range in self._ranges():
            size = (
                file_range.end
                - file_range.start
                + (0 if file_range.start else _OPEN_COST_BYTES)
            )
            if group_bytes and group_bytes + size > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file_range)
            group_bytes += size
        return list(map(ds.InputPartition, groups))

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + _ROW_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[FileRange]:
        files = [self._filesystem.get_file_info(self._root)]
        if not files[0].is_file:
            files = self._filesystem.get_file_info(
                fs.FileSelector(self._root, recursive=True)
            )
            files = [
                file
                for file in files
                if file.base_name.endswith(_SUFFIXES) and file.is_file
            ]
        for file in sorted(files, key=lambda file: file.path):
            split_offsets = []
            if (
                file.size > self._partition_bytes
                and self._filesystem.get_file_info(file.path + _CUTS_SUFFIX).is_file
            ):
                with self._filesystem.open_input_file(
                    file.path + _CUTS_SUFFIX
                ) as sidecar:
                    split_offsets = list(map(int, sidecar.read().split()))
            yield from (
                FileRange(file.path, start, end)
                for start, end in pairwise([0, *split_offsets, file.size])
            )

    def _records(self, file_range: FileRange) -> Iterator[dict]:
        with io.BufferedReader(
            self._filesystem.open_input_file(file_range.path), 1 << 16
        ) as file:
            while file_range.start < file_range.end:
                resume_at = yield from self._records_up_to_damage(file, file_range)
                file_range = file_range._replace(start=resume_at)

    def _records_up_to_damage(
        self, file: BinaryIO, file_range: FileRange
    ) -> Generator[dict, None, int]:
        """Yield rows up to the first corrupt record and return the offset to resume from.

        Each row is buffered until its gzip checksum has been verified.
        """
        scanner, pending_rows = (
            RecordScanner(file, file_range.start, file_range.end),
            [],
        )
        try:
            for offset, headers in scanner:
                yield from pending_rows
                row, pending_rows = (
                    self._header_row(file_range.path, offset, headers),
                    [],
                )
                if self._is_wanted(row):
                    pending_rows = [row | self._content(scanner, row["content_type"])]
        except ValueError as error:
            if not self._report_damage:
                raise ValueError(
                    f"{file_range.path} cannot be read past offset {scanner.offset}: {error}"
                ) from error
            yield from (row for row in pending_rows if row["offset"] < scanner.offset)
            resume_at = find_next_record_offset(
                file, scanner.offset, file_range.end, file_range.path.endswith(".gz")
            )
            error_headers = {
                "warc-type": DAMAGED,
                "content-length": resume_at - scanner.offset,
                "error": str(error),
            }
            yield from filter(
                self._is_wanted,
                [self._header_row(file_range.path, scanner.offset, error_headers)],
            )
            return resume_at
        yield from pending_rows
        return file_range.end

    def _header_row(self, path: str, offset: int, headers: dict) -> dict:
        row = {
            column: headers.pop(header, None)
            for column, header in self._header_columns.items()
        }
        length = int(headers.pop("content-length"))
        return row | {
            "content_length": length,
            "file": path,
            "offset": offset,
            "headers": headers,
        }

    def _is_wanted(self, row: dict) -> bool:
        return all(predicate(row) for predicate in self._predicates)

    def _content(self, scanner: RecordScanner, content_type: str | None) -> dict:
        if not self._with_payloads:
            return {}
        if (content_type or "").lower().startswith("application/http"):
            return dict(
                zip(("http_head", "payload"), split_http(scanner.block()), strict=True)
            )
        return {"payload": scanner.block()}


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes uniquely named staging files per task attempt and commits only those of successful attempts."""

    def __init__(self, options: Mapping[str, str], header_columns: Mapping[str, str]):
        self._filesystem, self._root = fs.FileSystem.from_uri(options["path"])
        self._compress = options.get("gzip", "true").lower() == "true"
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._cut_bytes = int(options.get("cut_bytes", _CUT_BYTES))
        self._header_columns = header_columns
        self._filesystem.create_dir(self._root)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        slices = (
            batch[i : i + _ROWS_AT_ONCE]
            for batch in iterator
            for i in range(0, len(batch), _ROWS_AT_ONCE)
        )
        rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        records, names = map(self._encode, rows), []
        for first_record in records:
            names += self._write_file(chain([first_record], records))
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        for name in chain.from_iterable(message.names for message in messages):
            self._filesystem.move(self._draft(name), f"{self._root}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            self._filesystem.delete_file(self._draft(name))

    def _draft(self, name: str) -> str:
        return f"{self._root}/_{name}.draft"

    def _encode(self, row: dict) -> bytes:
        headers = {
            header: row.get(column) for column, header in self._header_columns.items()
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        payload = row.get("payload") or b""
        block = (
            payload
            if row.get("http_head") is None
            else join_http(row["http_head"], payload)
        )
        return encode_record(headers, block, self._compress)

    def _write_file(self, records: Iterator[bytes]) -> list[str]:
        """Write records until one file reaches the target size, and save any split offsets to a sidecar file."""
        name = f"part-{uuid.uuid4().hex}{_SUFFIXES[self._compress]}"
        split_offsets = [0]
        size = 0
        with self._filesystem.open_output_stream(
            self._draft(name), compression=None, buffer_size=1 << 20
        ) as file:
            for record in records:
                if size - split_offsets[-1] >= self._cut_bytes:
                    split_offsets.append(size)
                size += file.write(record)
                if size >= self._file_bytes:
                    break
        if len(split_offsets) == 1:
            return [name]
        with self._filesystem.open_output_stream(
            self._draft(name + _CUTS_SUFFIX)
        ) as sidecar:
            sidecar.write(
                "".join(f"{offset}\n" for offset in split_offsets[1:]).encode()
            )
        return [name + _CUTS_SUFFIX, name]


def _as_predicate(condition: ds.Filter, columns: set[str]) -> Predicate | None:
    """Convert a Spark filter to a predicate, or return None if it cannot be pushed down."""
    if isinstance(condition, ds.Not):
        inner = _as_predicate(condition.child, columns)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    column, *nested = condition.attribute
    if nested or column not in columns:
        return None
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )
