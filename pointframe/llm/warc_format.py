"""Encode and parse WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, as written by web crawlers.
_SKIP_HEADER_FORMAT = "<4s5xBH2sHII"
_SKIP_HEADER_BYTES = struct.calcsize(_SKIP_HEADER_FORMAT)
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_MEMBER_START = re.compile(_GZIP_MAGIC)
_PEEK_BYTES = 1024
_CHUNK_BYTES = 1 << 20
_MOST_HEADER_BYTES = 16 << 20


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize one record. Headers set to ``None`` are omitted, and line breaks in values are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if not re.fullmatch(r"[!-9;-~]+", name):
            raise ValueError(f"{name!r} cannot be the name of a header")
        if value is not None:
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A"))
    record = b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )
    if not compress:
        return record
    compressed = zlib.compress(record, 3, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    sizes = _SKIP_HEADER_BYTES + len(compressed), len(record)
    return (
        struct.pack(_SKIP_HEADER_FORMAT, _GZIP_WITH_EXTRA, 255, 12, b"sl", 8, *sizes)
        + compressed
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded head and raw body."""
    head, _, body = block.partition(_HEADER_TERMINATOR)
    return head.decode(errors="replace"), body


def join_http(head: str, body: bytes) -> bytes:
    """Join a head and body into an HTTP message; the inverse of ``split_http``."""
    return head.encode() + _HEADER_TERMINATOR + body


def find_next_record_offset(
    file: BinaryIO, after_offset: int, end: int, is_gzip: bool
) -> int:
    """Return the first likely record start after ``after_offset``, or ``end``. Used to resume after corrupt data."""
    for chunk_start in range(after_offset + 1, end, _CHUNK_BYTES):
        file.seek(chunk_start)
        chunk = file.read(_CHUNK_BYTES + _PEEK_BYTES)
        for match in (_MEMBER_START if is_gzip else _VERSION_LINE).finditer(chunk):
            if not is_gzip or _is_gzip_record_start(
                chunk[match.start() : match.start() + _PEEK_BYTES]
            ):
                return min(chunk_start + match.start(), end)
    return end


def _is_gzip_record_start(compressed: bytes) -> bool:
    try:
        return bool(
            _VERSION_LINE.match(
                zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(compressed, 16)
            )
        )
    except zlib.error:
        return False


class RecordScanner:
    """Yields the offset and headers of each record that starts within a byte range of a file.

    A record's block is decoded only if ``block`` is called before advancing. Otherwise the scanner
    seeks past it; only gzip members without a size field must be decompressed to find their end.
    Header names are lowercased. Corrupt or truncated data raises ``ValueError``, leaving ``offset``
    at the start of the failing record or gzip member.
    """

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file, self._end = file, end
        self.offset = start
        self._member_end = None
        self._member_left = 0
        self._inflater = None
        self._buffer = b""
        self._block_left = 0
        file.seek(start)
        self._is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(start)

    def __iter__(self) -> Iterator[tuple[int, dict[str, str]]]:
        while self._find_record():
            if not self._is_gzip:
                self.offset = self._file.tell() - len(self._buffer)
            if self.offset >= self._end:
                return
            headers = self._read_headers()
            self._block_left = int(headers["content-length"])
            yield self.offset, headers
            self._skip_block()

    def block(self) -> bytes:
        """Read the content block of the current record."""
        return b"".join(self._block_chunks())

    def _find_record(self) -> bool:
        while not (stripped := self._buffer.lstrip(b"\r\n")):
            self._buffer = self._read(_PEEK_BYTES)
            if not self._buffer:
                return False
        self._buffer = stripped
        return True

    def _read_headers(self) -> dict[str, str]:
        while _HEADER_TERMINATOR not in self._buffer:
            chunk = self._read(max(_PEEK_BYTES, len(self._buffer)))
            if not chunk or len(self._buffer) > _MOST_HEADER_BYTES:
                raise ValueError("the headers of a record do not end")
            self._buffer += chunk
        raw_headers, _, self._buffer = self._buffer.partition(_HEADER_TERMINATOR)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
        headers = {}
        for line in lines:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError("a record lacks its version line or its length")
        return headers

    def _block_chunks(self) -> Iterator[bytes]:
        while self._block_left:
            data = self._buffer or self._read(min(self._block_left, _CHUNK_BYTES))
            if not data:
                raise ValueError("the file ends inside a record")
            chunk, self._buffer = data[: self._block_left], data[self._block_left :]
            self._block_left -= len(chunk)
            yield chunk

    def _skip_block(self) -> None:
        unread_bytes = self._block_left - len(self._buffer)
        if unread_bytes > 1 and not self._is_gzip:
            # Read the block's last byte to verify that the file is not truncated.
            self._file.seek(unread_bytes - 1, 1)
            self._buffer, self._block_left = b"", 1
        elif (
            unread_bytes > 0
            and self._member_end
            and self._member_left == unread_bytes + len(_HEADER_TERMINATOR)
        ):
            self._file.seek(self._member_end)
            self._inflater, self._buffer, self._block_left = None, b"", 0
        for _ in self._block_chunks():
            pass

    def _read(self, size: int) -> bytes:
        """Read up to ``size`` uncompressed bytes. The result is empty only at the end of the input."""
        if not self._is_gzip:
            return self._file.read(size)
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(size, _PEEK_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), 1)
                self._inflater = None
            elif not compressed and not data:
                raise ValueError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        self.offset, self._member_end = self._file.tell(), None
        if self.offset >= self._end:
            return False
        header = self._file.read(_SKIP_HEADER_BYTES).ljust(_SKIP_HEADER_BYTES)
        self._file.seek(self.offset)
        magic, _, _, field_id, field_size, compressed_size, self._member_left = (
            struct.unpack(_SKIP_HEADER_FORMAT, header)
        )
        has_size_field = (magic, field_id, field_size) == (_GZIP_WITH_EXTRA, b"sl", 8)
        if (
            has_size_field
            and _SKIP_HEADER_BYTES < compressed_size <= self._end - self.offset
        ):
            self._member_end = self.offset + compressed_size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return True
