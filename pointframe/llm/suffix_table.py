"""External-memory suffix sorting for large collections of short strings, one column at a time.

The table has one row per suffix, in sorted order: the preceding symbol (the Burrows-Wheeler
transform, BWT), the longest common prefix (LCP) with the previous row, and the suffix position.
Iteration *j* inserts the length-*j* suffix of every string, reading the old table and writing the
new one sequentially (Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very
large collections of strings", 2016). Only one page is held in memory; the rest is spilled to files.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

END_SYMBOL = 0
PAGE_ROWS = 1 << 17


class Page(NamedTuple):
    """Consecutive rows of the suffix table."""

    bwt: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


class _SpillableTable:
    """One iteration's table, written once and read sequentially. Spills to a file if it exceeds one page."""

    def __init__(
        self, pages: Iterable[Page], n_rows: int, spill_dir: str, page_rows: int
    ):
        self.n_rows = n_rows
        self._pages = []
        self._path = None
        if n_rows <= page_rows:
            self._pages = list(pages)
            return
        self._filesystem, root = fs.FileSystem.from_uri(spill_dir)
        self._filesystem.create_dir(root)
        self._path = f"{root}/{uuid.uuid4().hex}"
        batches = (
            pa.record_batch(part._asdict())
            for page in pages
            for part in _split_page(page, page_rows)
        )
        first_batch = next(batches)
        with self._filesystem.open_output_stream(self._path) as file, pa.ipc.new_stream(
            file, first_batch.schema
        ) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch)

    def __iter__(self) -> Iterator[Page]:
        yield from self._pages
        if self._path:
            with self._filesystem.open_input_stream(self._path) as file:
                for batch in pa.ipc.open_stream(file):
                    yield Page(*(column.to_numpy() for column in batch.columns))

    def discard(self) -> None:
        if self._path:
            self._filesystem.delete_file(self._path)


def build_suffix_table(
    text: np.ndarray, spill_dir: str, page_rows: int = PAGE_ROWS
) -> Iterator[Page]:
    """Yield the suffix table of concatenated strings of positive symbols, each terminated by ``END_SYMBOL``.

    Common prefixes stop at string boundaries. Temporary files are written to ``spill_dir`` and cleaned up.
    """
    max_length = np.diff(np.flatnonzero(text == END_SYMBOL), prepend=-1).max(initial=0)
    suffixes = np.flatnonzero(text == END_SYMBOL).astype(
        np.min_scalar_type(-len(text) - 1)
    )
    n_strings = len(suffixes)
    n_symbols = int(text.max(initial=END_SYMBOL)) + 1
    rows = np.arange(n_strings)
    initial_page = Page(
        text[suffixes - 1],
        np.zeros(n_strings, np.min_scalar_type(max_length)),
        suffixes,
    )
    table = _SpillableTable([initial_page], n_strings, spill_dir, page_rows)
    try:
        while (is_active := text[suffixes - 1] != END_SYMBOL).any():
            rows, suffixes = rows[is_active], suffixes[is_active] - 1
            symbols = text[suffixes]
            counts, ranks, prev_lcp, next_lcp = _compute_ranks_and_lcps(
                table, rows, symbols, n_symbols
            )
            counts[END_SYMBOL] = n_strings
            order = np.argsort(symbols, kind="stable")
            rows, suffixes = ((counts.cumsum() - counts)[symbols] + ranks)[
                order
            ], suffixes[order]
            new_entries = Page(text[suffixes - 1], prev_lcp[order] + 1, suffixes)
            next_table = _SpillableTable(
                _insert_rows(table, rows, new_entries, next_lcp[order] + 1),
                table.n_rows + len(rows),
                spill_dir,
                page_rows,
            )
            table.discard()
            table = next_table
        yield from table
    finally:
        table.discard()


def _compute_ranks_and_lcps(
    table: _SpillableTable, rows: np.ndarray, symbols: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, ...]:
    """Return the BWT symbol counts, plus the rank and LCPs of each query row in ``rows`` (sorted ascending).

    The rank is the number of earlier rows with the same BWT symbol. The LCPs are with the previous
    and next row that has that symbol, or -1 if there is no such row.
    """
    counts = np.zeros(n_symbols, np.int64)
    ranks = np.empty(len(rows), np.int64)
    prev_lcp = np.full(len(rows), -1)
    next_lcp = np.full(len(rows), -1)
    # Per-symbol state across pages: the minimum LCP since its last row, and that row's query index, if any.
    running_min_lcp = np.full(n_symbols, -1)
    pending_query = np.full(n_symbols, -1)
    page_start = 0
    for bwt, lcp, _ in table:
        order = np.argsort(bwt, kind="stable")
        bucket_ends = np.searchsorted(
            bwt, np.arange(n_symbols).astype(bwt.dtype), "right", order
        )
        bucket_starts = np.append(0, bucket_ends[:-1])
        page_symbols = np.flatnonzero(bucket_ends > bucket_starts)
        if len(resolved_symbols := page_symbols[pending_query[page_symbols] >= 0]):
            min_lcp_to_first = np.minimum.accumulate(lcp)[
                order[bucket_starts[resolved_symbols]]
            ]
            next_lcp[pending_query[resolved_symbols]] = np.minimum(
                running_min_lcp[resolved_symbols], min_lcp_to_first
            )
            pending_query[resolved_symbols] = -1

        query_indices = np.arange(
            *np.searchsorted(rows, [page_start, page_start + len(bwt)])
        )
        local_rows = rows[query_indices] - page_start
        query_symbols = symbols[query_indices]
        is_query = np.zeros(len(bwt), bool)
        sorted_pos = np.empty(len(query_indices), np.int64)
        is_query[local_rows] = True
        sorted_pos[np.argsort(query_symbols, kind="stable")] = np.flatnonzero(
            is_query.take(order)
        )
        is_first = sorted_pos == bucket_starts[query_symbols]
        is_last = sorted_pos == bucket_ends[query_symbols] - 1
        ranks[query_indices] = (
            counts[query_symbols] + sorted_pos - bucket_starts[query_symbols]
        )
        padded_lcp = np.append(lcp, lcp.dtype.type(np.iinfo(lcp.dtype).max))
        local_lcp = _range_min_lcp(
            padded_lcp, np.where(is_first, -1, order[sorted_pos - 1]), local_rows
        )
        prev_lcp[query_indices] = np.where(
            is_first, np.minimum(local_lcp, running_min_lcp[query_symbols]), local_lcp
        )
        next_lcp[query_indices[~is_last]] = _range_min_lcp(
            padded_lcp, local_rows[~is_last], order[sorted_pos[~is_last] + 1]
        )

        counts += bucket_ends - bucket_starts
        page_start += len(bwt)
        if page_start < table.n_rows:
            min_lcp_to_end = np.minimum.accumulate(padded_lcp[::-1])[::-1]
            running_min_lcp = np.minimum(running_min_lcp, min_lcp_to_end[0])
            running_min_lcp[page_symbols] = min_lcp_to_end[
                order[bucket_ends[page_symbols] - 1] + 1
            ]
            pending_query[query_symbols[is_last]] = query_indices[is_last]
    return counts, ranks, prev_lcp, next_lcp


def _range_min_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows, which is the minimum of ``lcp`` over ``(start, end]``."""
    return np.minimum.reduceat(
        lcp, np.column_stack([start_rows, end_rows]).ravel() + 1
    )[::2]


def _insert_rows(
    table: _SpillableTable, rows: np.ndarray, new_entries: Page, next_lcp: np.ndarray
) -> Iterator[Page]:
    """Yield the table with ``new_entries`` inserted at the ascending ``rows``, updating each following row's LCP."""
    insertion_points = rows - np.arange(len(rows))
    page_start = 0
    new_start = 0
    for page in table:
        page_end = page_start + len(page.bwt)
        new_end = (
            np.searchsorted(insertion_points, page_end)
            if page_end < table.n_rows
            else len(rows)
        )
        local_rows = rows[new_start:new_end] - page_start - new_start
        is_existing = np.ones(len(page.bwt) + len(local_rows), bool)
        is_existing[local_rows] = False
        merged = Page(*(np.empty(len(is_existing), column.dtype) for column in page))
        for column, old_values, new_values in zip(
            merged, page, new_entries, strict=True
        ):
            column[is_existing], column[local_rows] = (
                old_values,
                new_values[new_start:new_end],
            )
        has_next = local_rows + 1 < len(is_existing)
        merged.lcp[local_rows[has_next] + 1] = next_lcp[new_start:new_end][has_next]
        yield merged
        page_start, new_start = page_end, new_end


def _split_page(page: Page, page_rows: int) -> Iterator[Page]:
    bounds = np.linspace(0, len(page.bwt), -(-len(page.bwt) // page_rows) + 1).astype(
        int
    )
    return (
        Page(*(column[start:end] for column in page)) for start, end in pairwise(bounds)
    )
