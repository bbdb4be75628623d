"""Remove long repeated substrings from a corpus using suffix arrays.

A *window* is a string of ``min_bytes`` bytes. It is repeated if its suffix shares a prefix of at
least that length with an adjacent entry in the suffix array. The arrays are built column by column
(see ``suffix_table``), which takes one pass per symbol of the longest string. So instead of one
collection of whole documents, Spark builds many small collections of short strings:

1. Each window selects a *core* (minimizer): its fixed-length substring with the smallest hash.
   Equal windows select equal cores, so windows with different cores never need to be compared.
2. Consecutive windows with the same core form an *excerpt*, which is kept if the core is repeated.
3. Excerpts are deduplicated and partitioned by core into collections, where each core is encoded as
   a single symbol. A skewed core, one with too many excerpts, is split by extending it.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from pointframe.functions.values import truncating_div
from pointframe.llm.arrays import (
    split_batches_by_size,
    flatten_to_bytes,
    positions_within_runs,
    run_start_indices,
)
from pointframe.llm.frames import (
    digest,
    find_exact_duplicates,
    select_id_and_text,
    limit_arrow_batch_size,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
    to_utf8_bytes,
    drop_exact_duplicates,
)
from pointframe.llm.suffix_table import END_SYMBOL, build_suffix_table
from pointframe.plans.joins import broadcast_if_small, lookup_join
from pointframe.plans.scratch import working_folder

_COLLECTION_SYMBOLS = 1 << 16
_COLLECTIONS_PER_TASK, _TASKS_PER_SLOT = 16, 64
_WINDOWS_PER_STEP = 1 << 16
_EXCERPTS_PER_BATCH = 1 << 12
_STRIDE_REDUCTION_FACTOR = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_FIRST_CORE_SYMBOL = 257

_CORES_SCHEMA = (
    "doc_id bigint, core_hash bigint, start bigint, n_left int, n_windows int"
)
_EXCERPTS_SCHEMA = "doc_id bigint, start bigint, core binary, left binary, right binary"
_WINDOWS_SCHEMA = "doc_id bigint, start bigint, n_windows bigint"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_windows: int = 128,
    max_excerpts: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, within and across documents, including overlapping ones. Returns
    ``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets ``start`` and ``end``) and the
    ``kept`` bytes, which may begin or end inside a multi-byte character.

    Null text is treated as empty, and text of any length is scanned in chunks of bounded size. Rows
    with a null id are dropped, duplicate ids keep the row with the greatest text, and empty input
    returns no rows. ``max_windows`` (per excerpt) and ``max_excerpts`` (per core) only control how
    the work is partitioned and never change the result.
    """
    if min(min_bytes, max_windows, max_excerpts) < 1:
        raise ValueError("min_bytes, max_windows and max_excerpts must be positive")
    stride = 1 << (min(max_windows, max(min_bytes // 2, 1)).bit_length() - 1)
    limit_arrow_batch_size(docs.sparkSession)
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_col, text_col), "doc_id"
    ).withColumn("text", to_utf8_bytes("text"))
    long_texts = texts.filter(length("text") >= min_bytes)
    duplicates = find_exact_duplicates(
        checkpoint_and_clean_shuffle(
            long_texts.select("doc_id", digest(col("text")).alias("digest")), "digests"
        )
    )

    excerpts = _find_candidate_excerpts(
        drop_exact_duplicates(long_texts, duplicates), min_bytes, stride
    )
    with working_folder(docs.sparkSession, "suffix-tables") as folder:
        windows = _find_repeated_windows(excerpts, stride, max_excerpts, folder.uri)
        spans = checkpoint_and_clean_shuffle(
            _covered_spans(windows, min_bytes), "repeated-spans"
        )

    joined = texts.join(broadcast_if_small(spans), "doc_id", "left").join(
        broadcast_if_small(duplicates), "doc_id", "left"
    )
    full_text_span = array(_span(lit(0), length("text")))
    removed_spans = when(isnotnull("original"), full_text_span).otherwise(
        coalesce("spans", array())
    )
    has_repeats = size(removed_spans) > 0
    remaining_text = arrow_udf(_remove_spans, "binary")(
        when(has_repeats, col("text")).otherwise(lit(b"")), removed_spans
    )
    return joined.select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        removed_spans.alias("spans"),
        when(has_repeats, remaining_text).otherwise(col("text")).alias("kept"),
    )


def _find_candidate_excerpts(
    texts: DataFrame, min_bytes: int, stride: int
) -> DataFrame:
    """Return excerpts with a repeated core hash: their ``start``, core digest, and left and right context."""
    cores = checkpoint_and_clean_shuffle(
        texts.mapInArrow(partial(_select_cores, min_bytes, stride), _CORES_SCHEMA),
        "cores",
    )
    repeated_hashes = (
        cores.groupBy("core_hash").count().filter("count > 1").select("core_hash")
    )
    candidates = lookup_join(
        cores,
        checkpoint_and_clean_shuffle(repeated_hashes, "recurring-cores"),
        "core_hash",
        "semi",
        broadcast_bytes=0,
    )
    sorted_positions = sort_array(collect_list(array("start", "n_left", "n_windows")))
    positions = candidates.groupBy("doc_id").agg(sorted_positions.alias("places"))
    with_positions = texts.join(
        checkpoint_and_clean_shuffle(positions, "excerpt-places"), "doc_id"
    )
    return checkpoint_and_clean_shuffle(
        with_positions.mapInArrow(
            partial(_extract_excerpts, min_bytes, stride), _EXCERPTS_SCHEMA
        ),
        "excerpts",
    )


def _select_cores(
    min_bytes: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that select the same core from their ``stride`` candidates."""
    core_bytes = min_bytes - stride + 1
    step_bytes = _WINDOWS_PER_STEP + min_bytes - 1
    powers = np.full(step_bytes, _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        step_bytes, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod() * np.uint64(_HASH_BASE)
    positions = np.arange(step_bytes, dtype=np.uint64)
    position_mask = np.uint64(0xFFFFFFFF)

    def find_core_runs(
        data: np.ndarray, doc_offsets: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        prefix_sums = np.append(np.uint64(0), (data * powers[: len(data)]).cumsum())
        hashes = (
            prefix_sums[core_bytes:] - prefix_sums[:-core_bytes]
        ) * inverse_powers[: len(prefix_sums) - core_bytes]
        minimizers = (hashes & ~position_mask) | positions[: len(hashes)]
        for width in 1 << np.arange(stride.bit_length() - 1):
            minimizers = np.minimum(minimizers[:-width], minimizers[width:])
        starts = np.union1d(
            run_start_indices(minimizers),
            doc_offsets[(doc_offsets >= 0) & (doc_offsets < len(minimizers))],
        )
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        n_windows = (
            np.minimum(
                np.append(starts[1:], len(minimizers)),
                doc_offsets[doc_indices + 1] - min_bytes + 1,
            )
            - starts
        )
        core_starts = (minimizers[starts] & position_mask).astype(np.int64)
        columns = {
            "doc_id": doc_ids[doc_indices],
            "core_hash": hashes[core_starts].view(np.int64),
            "start": starts - doc_offsets[doc_indices],
            "n_left": (core_starts - starts).astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
        }
        return pa.record_batch(columns).filter(n_windows > 0)

    for batch in split_batches_by_size(batches):
        (data, doc_offsets), doc_ids = (
            flatten_to_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        step_offsets = range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP)
        run_batches = [
            find_core_runs(
                data[offset : offset + step_bytes], doc_offsets - offset, doc_ids
            )
            for offset in step_offsets
        ]
        yield from pa.Table.from_batches(run_batches).combine_chunks().to_batches()


def _extract_excerpts(
    min_bytes: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    core_bytes = min_bytes - stride + 1

    def iter_excerpts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text, positions in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["places"]
        ):
            for start, n_left, n_windows in map(
                np.ndarray.tolist, positions.values.flatten().to_numpy().reshape(-1, 3)
            ):
                excerpt = text[start : start + n_windows - 1 + min_bytes]
                core = hashlib.blake2b(
                    excerpt[n_left : n_left + core_bytes], digest_size=16
                ).digest()
                yield doc_id, start, core, excerpt[:n_left], excerpt[
                    n_left + core_bytes :
                ]

    for rows in batched(
        chain.from_iterable(map(iter_excerpts, split_batches_by_size(batches))),
        _EXCERPTS_PER_BATCH,
    ):
        yield pa.record_batch(
            list(zip(*rows, strict=True)), ["doc_id", "start", "core", "left", "right"]
        )


def _find_repeated_windows(
    excerpts: DataFrame, stride: int, max_excerpts: int, folder: str
) -> DataFrame:
    """Return runs of repeated windows. A window consists of a core and ``stride - 1`` context bytes."""
    content_cols = ["core", "left", "right"]
    n_symbols = length("left") + length("right") + 1
    # Every window of a duplicated excerpt is repeated, so the search does not need its doc_id.
    doc_id_if_unique = when(count("*") == 1, F.min("doc_id")).alias("doc_id")
    distinct = checkpoint_and_clean_shuffle(
        excerpts.groupBy(*content_cols).agg(
            doc_id_if_unique, F.min("start").alias("start")
        ),
        "distinct-excerpts",
    )
    excerpt_key = digest(
        concat(
            "core",
            length("left").cast("string").cast("binary"),
            lit(b":"),
            "left",
            "right",
        )
    )
    duplicate_keys = distinct.filter(isnull("doc_id")).select(excerpt_key.alias("name"))
    keyed_excerpts = excerpts.select(
        "doc_id",
        "start",
        (n_symbols - stride + 1).alias("n_windows"),
        excerpt_key.alias("name"),
    )
    repeats = checkpoint_and_clean_shuffle(
        lookup_join(
            keyed_excerpts, duplicate_keys, "name", "semi", broadcast_bytes=0
        ).drop("name"),
        "copied-excerpts",
    )

    cores = distinct.groupBy("core").agg(
        count("*").alias("n_excerpts"),
        count("doc_id").alias("n_owned"),
        F.sum(n_symbols).alias("n_symbols"),
    )
    cores = checkpoint_and_clean_shuffle(
        cores.filter("n_excerpts > 1 and n_owned > 0"), "shared-cores"
    )
    is_skewed = col("n_excerpts") > max_excerpts
    n_skewed, n_unskewed_symbols = cores.agg(
        count_if(is_skewed), F.sum(when(~is_skewed, col("n_symbols")))
    ).first()
    if n_unskewed_symbols:
        unskewed_excerpts = lookup_join(
            distinct, cores.filter(~is_skewed).select("core"), "core", "semi"
        )
        repeats = repeats.union(
            _search_collections(
                unskewed_excerpts,
                n_unskewed_symbols // _COLLECTION_SYMBOLS + 1,
                stride,
                folder,
            )
        )
    if n_skewed:
        skewed_excerpts = lookup_join(
            distinct, cores.filter(is_skewed).select("core"), "core", "semi"
        )
        new_stride = max(stride // _STRIDE_REDUCTION_FACTOR, 1)
        split_excerpts = checkpoint_and_clean_shuffle(
            _extend_cores(skewed_excerpts, stride, new_stride), "excerpts"
        )
        repeats = repeats.union(
            _find_repeated_windows(split_excerpts, new_stride, max_excerpts, folder)
        )
    return repeats.filter(isnotnull("doc_id"))


def _search_collections(
    excerpts: DataFrame, n_collections: int, stride: int, folder: str
) -> DataFrame:
    """Hash-partition excerpts by core into collections and search each for repeated windows.

    Collections are small in bytes but slow to sort, so the task count is not left to adaptive execution.
    """
    n_slots = excerpts.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(n_collections // _COLLECTIONS_PER_TASK, n_slots),
        n_collections,
        _TASKS_PER_SLOT * n_slots,
    )
    with_collection = excerpts.withColumn(
        "collection", pmod(xxhash64("core"), lit(n_collections))
    )
    collections = with_collection.repartition(n_tasks, "collection").groupBy(
        "collection"
    )
    return collections.applyInArrow(
        lambda collection: _search_collection(collection, stride, folder),
        _WINDOWS_SCHEMA,
    )


def _search_collection(excerpts: pa.Table, stride: int, folder: str) -> pa.Table:
    """Build one collection's suffix table and return runs of windows that fully match an adjacent suffix's prefix."""
    cores, left, right = (
        excerpts[name].combine_chunks() for name in ("core", "left", "right")
    )
    core_symbols = cores.dictionary_encode().indices.to_numpy() + _FIRST_CORE_SYMBOL
    (left, left_offsets), (right, right_offsets) = flatten_to_bytes(
        left
    ), flatten_to_bytes(right)
    n_left = np.diff(left_offsets)
    n_right = np.diff(right_offsets)
    offsets = left_offsets + right_offsets + 2 * np.arange(len(left_offsets))
    starts = offsets[:-1]

    text = np.full(offsets[-1], END_SYMBOL, np.min_scalar_type(core_symbols.max()))
    text[np.repeat(starts, n_left) + positions_within_runs(n_left)] = (
        left.astype(text.dtype) + 1
    )
    text[starts + n_left] = core_symbols
    text[np.repeat(starts + n_left + 1, n_right) + positions_within_runs(n_right)] = (
        right.astype(text.dtype) + 1
    )

    alphabet, ranks = np.unique(text, return_inverse=True)
    is_repeated = np.zeros(len(text), bool)
    prev_suffix = 0
    for _, lcp, suffixes in build_suffix_table(
        ranks.astype(np.min_scalar_type(len(alphabet))), folder
    ):
        is_repeated[suffixes[lcp >= stride]] = is_repeated[
            np.append(prev_suffix, suffixes[:-1])[lcp >= stride]
        ] = True
        prev_suffix = suffixes[-1]
    repeat_starts, repeat_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    excerpt_indices = np.searchsorted(starts, repeat_starts, "right") - 1
    starts_in_doc = (
        excerpts["start"].to_numpy()[excerpt_indices]
        + repeat_starts
        - starts[excerpt_indices]
    )
    return pa.table(
        {
            "doc_id": excerpts["doc_id"].take(excerpt_indices),
            "start": starts_in_doc,
            "n_windows": repeat_ends - repeat_starts,
        }
    )


def _extend_cores(excerpts: DataFrame, stride: int, new_stride: int) -> DataFrame:
    """Split excerpts by the left context length of their windows, and extend each part's core.

    Bytes common to all windows in a part are added to the core, making it more selective.
    At a stride of one the core is the whole window, and so has a single distinct excerpt.
    """
    max_left = length("left")
    min_left = stride - 1 - length("right")
    parts = sequence(
        truncating_div(min_left, new_stride), truncating_div(max_left, new_stride)
    )
    part_min_left = (col("part") * new_stride).cast("int")
    part_max_left = part_min_left + new_stride - 1

    def slice_context(side: str, start: Column, end: Column) -> Column:
        return substring(side, start + 1, end - start)

    start_offset = max_left - least(max_left, part_max_left)
    n_added_right = stride - 1 - part_max_left
    extensions = (
        slice_context("left", max_left - part_min_left, max_left),
        slice_context("right", lit(0), n_added_right),
    )
    return excerpts.withColumn("part", explode(parts)).select(
        "doc_id",
        (col("start") + start_offset).alias("start"),
        digest(
            concat("core", *extensions, part_min_left.cast("string").cast("binary"))
        ).alias("core"),
        slice_context("left", start_offset, max_left - part_min_left).alias("left"),
        slice_context(
            "right", n_added_right, stride - 1 - greatest(min_left, part_min_left)
        ).alias("right"),
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))


def _covered_spans(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into byte spans."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("end", col("start") + col("n_windows") - 1 + min_bytes)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span_no")
        .agg(_span(F.min("start"), F.max("end")).alias("span"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )

    return pa.array(
        map(remove_from_text, texts.to_pylist(), spans.to_pylist()), pa.binary()
    )
