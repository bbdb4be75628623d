"""Detect line boundaries in a byte stream. Runs on executors, one block at a time.

String fields may contain newlines, so a line extends to whichever newline makes it syntactically
valid. If there is none, the line ends at the next newline, so an unclosed quote invalidates only
its own line.
"""

import codecs
import gzip
import io
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

from pointframe.functions.line_format import (
    FIELDS_AND_TIME,
    NAME,
    OPEN_STRING,
    SERIES,
    VALUE,
)

BLOCK_BYTES = 256 << 10
CORRUPT_FILE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError)

Splitter = Callable[[BinaryIO], Iterator[list[bytes]]]

# Number of blocks an unterminated string may span before the scanner looks ahead for its closing quote.
_MAX_BLOCKS_BEFORE_LOOKAHEAD = 16
_GZIP_MAGIC = b"\x1f\x8b"
_COMPLETE_LINE = rf"{SERIES} {FIELDS_AND_TIME}(?=\n|\Z)"
_INCOMPLETE_LINE = rf"{SERIES} (?:{NAME}={VALUE},)*+{NAME}={OPEN_STRING}\Z"
_UNQUOTED_LINE = r'[^"\n]*+(?=\n)'
_PARTIAL_BLOCK_PATTERN = re.compile(
    rf"(?!\Z)({_UNQUOTED_LINE}|{_COMPLETE_LINE}|{_INCOMPLETE_LINE}|.*+)\n?".encode()
)
_FINAL_BLOCK_PATTERN = re.compile(
    rf"(?!\Z)({_UNQUOTED_LINE}|{_COMPLETE_LINE}|.*+)\n?".encode()
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 16 * BLOCK_BYTES)


def is_gzipped(stream: BinaryIO) -> bool:
    """Return whether the stream starts with the gzip magic bytes, and rewind it."""
    stream.seek(0)
    magic = stream.read(len(_GZIP_MAGIC))
    stream.seek(0)
    return magic == _GZIP_MAGIC


def open_decompressed(stream: BinaryIO) -> BinaryIO:
    """Return the rewound stream, wrapped in a decompressor if it is gzipped."""
    return gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped(stream) else stream


def is_readable(stream: BinaryIO) -> bool:
    """Return whether the entire stream decompresses (if gzipped) and decodes as UTF-8 without errors."""
    text = open_decompressed(stream)
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        while block := text.read(BLOCK_BYTES):
            decoder.decode(block)
        decoder.decode(b"", final=True)
    except CORRUPT_FILE_ERRORS:
        return False
    return True


def line_blocks(
    text: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield blocks of lines from the current position, keeping empty lines and stripping line terminators."""
    pending = b""
    while block := _read_to_line_feed(text, max(block_bytes, len(pending))):
        pending += block
        if pending.endswith(b"\n"):
            lines = _PARTIAL_BLOCK_PATTERN.findall(pending)
            # A matched line can only end with a newline if it has an unterminated string.
            pending = lines.pop() if lines[-1].endswith(b"\n") else b""
            if len(
                pending
            ) > _MAX_BLOCKS_BEFORE_LOOKAHEAD * block_bytes and not _has_valid_continuation(
                pending, text, block_bytes
            ):
                malformed_line, _, pending = pending.partition(b"\n")
                lines.append(malformed_line)
            yield lines
    if pending:
        yield _FINAL_BLOCK_PATTERN.findall(pending)


def plain_blocks(text: BinaryIO) -> Iterator[list[bytes]]:
    """Like ``line_blocks``, but treat every newline as a line terminator."""
    while block := _read_to_line_feed(text, BLOCK_BYTES):
        yield block.removesuffix(b"\n").split(b"\n")


def _read_to_line_feed(text: BinaryIO, n_bytes: int) -> bytes:
    return text.read(n_bytes) + text.readline()


def _has_valid_continuation(
    partial_line: bytes, text: BinaryIO, block_bytes: int
) -> bool:
    """Look ahead to check whether a line with an unterminated string ends up syntactically valid.

    Blocks without a quote cannot close the string and are discarded, so an unmatched quote in a
    large numeric file does not load the rest of the file into memory.
    """
    position, buffer = text.tell(), partial_line
    while block := _read_to_line_feed(text, block_bytes):
        if b'"' in block:
            buffer += block
            if not _PARTIAL_BLOCK_PATTERN.match(buffer)[1].endswith(b"\n"):
                break
    text.seek(position)
    return len(_FINAL_BLOCK_PATTERN.match(buffer)[1]) >= len(partial_line)


def lines_starting_within(
    blocks: Iterator[list[bytes]], n_bytes: int
) -> Iterator[list[bytes]]:
    """Yield blocks, stopping after the last line that starts within the first ``n_bytes``."""
    while n_bytes > 0 and (lines := next(blocks, None)) is not None:
        start_offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
        yield lines[: bisect_left(start_offsets, n_bytes)]
        n_bytes -= start_offsets[-1]
