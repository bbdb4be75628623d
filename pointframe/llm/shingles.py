"""Extract word n-grams (*shingles*) and find those shared by multiple documents.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle is stored as a
64-bit hash. Only a collision within a pair of documents can change their overlap, so the
probability of that does not grow with the corpus.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pointframe.llm.arrays import (
    split_batches_by_size,
    positions_within_runs,
    run_start_indices,
    mix64,
    run_start_mask,
)

_SHINGLES_PER_RANGE = 1 << 20
_MIN_HASH_RANGES = 64
_POSTING_BATCH_BYTES = 4 << 20
# Document frequencies at which a shingle is treated as a hot key.
_HOT_IN_BATCH, _HOT_IN_CORPUS = 16, 1 << 14

_PACKED_POSTINGS_SCHEMA = (
    "hash_range bigint, kind string, shingles array<bigint>, doc_ids array<bigint>"
)


def summarize_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Return the shingle set's ``size`` and ``digest`` per ``doc_id``. The digest is null for an empty set."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            doc_indices, shingles = _shingle_sets(batch["text"], n_words)
            sizes = np.bincount(doc_indices, minlength=batch.num_rows)
            digests = [
                xxhash.xxh3_128_digest(s) if len(s) else None
                for s in np.split(shingles, sizes.cumsum()[:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    return texts.mapInArrow(summarize, "doc_id bigint, size bigint, digest binary")


def shared_tokens(texts: DataFrame, n_words: int, n_shingles: int) -> DataFrame:
    """Return shingles shared by multiple documents as rows of ``doc_id``, ``token`` and ``weight``.

    Shingles that occur in exactly the same documents are interchangeable, so they are merged into
    one token weighted by their count. This reduces a pair of near-duplicates to a few rows.

    The hash space is partitioned into ranges of bounded size, based on the corpus total
    ``n_shingles``. To avoid skew, a hot shingle's range only receives a hot-key marker. Its postings
    are partitioned by document id instead, and the shingle is emitted as its own token.
    """
    n_ranges = max(n_shingles // _SHINGLES_PER_RANGE + 1, _MIN_HASH_RANGES)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _POSTING_BATCH_BYTES):
            doc_indices, shingles = _shingle_sets(batch["text"], n_words)
            doc_ids = batch["doc_id"].to_numpy()[doc_indices]
            distinct, inverse, counts = np.unique(
                shingles, return_inverse=True, return_counts=True
            )
            is_hot = counts[inverse] >= _HOT_IN_BATCH
            hot_shingles = distinct[counts >= _HOT_IN_BATCH]
            yield _pack_postings(
                "plain",
                shingles[~is_hot],
                doc_ids[~is_hot],
                shingles[~is_hot],
                n_ranges,
            )
            doc_id_hashes = mix64(doc_ids[is_hot].view(np.uint64))
            yield _pack_postings(
                "hot", shingles[is_hot], doc_ids[is_hot], doc_id_hashes, n_ranges
            )
            yield _pack_postings(
                "announced",
                hot_shingles,
                np.zeros(len(hot_shingles), np.int64),
                hot_shingles,
                n_ranges,
            )

    # Sort so that a retried task builds the same batches and therefore detects the same hot shingles.
    packed_postings = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_postings, _PACKED_POSTINGS_SCHEMA
    )
    partial_weights = packed_postings.groupBy("hash_range").applyInArrow(
        _reduce_hash_range, "doc_id bigint, token bigint, weight bigint"
    )
    return (
        partial_weights.groupBy("doc_id", "token")
        .sum("weight")
        .toDF("doc_id", "token", "weight")
    )


def _shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row indices and hashes of each text's distinct shingles.

    A non-blank text with fewer than ``n_words`` words produces a single shingle.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    doc_indices = pc.list_parent_indices(split).filter(is_word).to_numpy()
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    hashes = np.append(
        vocabulary[words.indices.to_numpy()], np.zeros(n_words, np.uint64)
    )

    lengths = np.bincount(doc_indices, minlength=len(texts))
    words_left = lengths[doc_indices] - positions_within_runs(lengths)
    shingles = np.zeros(len(doc_indices), np.uint64)
    for offset in range(n_words):
        shingles = mix64(
            shingles
            + hashes[offset : offset + len(doc_indices)] * (offset < words_left)
        )
    is_valid = (words_left >= n_words) | run_start_mask(doc_indices)
    doc_indices = doc_indices[is_valid]
    shingles = shingles[is_valid]
    for start, end in pairwise([*run_start_indices(doc_indices), len(doc_indices)]):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(doc_indices, shingles)
    return doc_indices[is_first_occurrence], shingles[is_first_occurrence]


def _pack_postings(
    kind: str,
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    partition_keys: np.ndarray,
    n_ranges: int,
) -> pa.RecordBatch:
    """Pack postings into one row per hash range, which shuffles far less data than one row per posting."""
    ranges = (partition_keys % np.uint64(n_ranges)).astype(np.min_scalar_type(n_ranges))
    order = np.argsort(ranges, kind="stable")
    starts = run_start_indices(ranges[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "hash_range": ranges[order[starts]].astype(np.int64),
            "kind": pa.repeat(kind, len(starts)),
            "shingles": pa.ListArray.from_arrays(
                offsets, shingles[order].view(np.int64)
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids[order]),
        }
    )


def _reduce_hash_range(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a hash range's packed postings to tokens. Hot shingles are emitted eagerly to bound memory use."""
    hot_shingles = np.empty(0, np.int64)
    buffer = []
    n_buffered = 0
    buffer_limit = 2 * _SHINGLES_PER_RANGE
    for batch in parcels:
        yield _aggregate_token_weights(*_unpack_postings(batch, "hot"))
        hot_shingles = np.union1d(hot_shingles, _unpack_postings(batch, "announced")[0])
        buffer.append(_unpack_postings(batch, "plain"))
        n_buffered += buffer[-1].shape[1]
        if n_buffered > buffer_limit:
            postings = np.hstack(buffer)
            distinct, counts = np.unique(postings[0], return_counts=True)
            hot_shingles = np.union1d(hot_shingles, distinct[counts >= _HOT_IN_CORPUS])
            is_hot = np.isin(postings[0], hot_shingles)
            yield _aggregate_token_weights(*postings[:, is_hot])
            buffer = [postings[:, ~is_hot]]
            n_buffered = np.count_nonzero(~is_hot)
            buffer_limit = max(buffer_limit, 2 * n_buffered)
    yield _shingles_to_tokens(*np.hstack(buffer), hot_shingles)


def _unpack_postings(parcels: pa.RecordBatch, kind: str) -> np.ndarray:
    """Unpack postings of the given ``kind`` into a 2 x N array of shingles and document ids."""
    filtered = parcels.filter(pc.equal(parcels["kind"], kind))
    return np.stack(
        [filtered[name].flatten().to_numpy() for name in ("shingles", "doc_ids")]
    )


def _shingles_to_tokens(
    shingles: np.ndarray, doc_ids: np.ndarray, hot_shingles: np.ndarray
) -> pa.RecordBatch:
    """Convert shingles to weighted tokens, dropping those that occur in only one document.

    A hot shingle is its own token. For any other shingle, the token is a hash of its document ids.
    """
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_hot = np.isin(distinct, hot_shingles, assume_unique=True) | (
        counts >= _HOT_IN_CORPUS
    )
    is_shared = ((counts > 1) | is_hot)[inverse]
    inverse = inverse[is_shared]
    doc_ids = doc_ids[is_shared]
    signatures = np.zeros(len(distinct), np.uint64)
    np.add.at(signatures, inverse, mix64(doc_ids.view(np.uint64)) | np.uint64(1))
    return _aggregate_token_weights(
        np.where(is_hot, distinct, signatures.view(np.int64))[inverse], doc_ids
    )


def _aggregate_token_weights(tokens: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    postings = pa.table({"doc_id": doc_ids, "token": tokens})
    counts = postings.group_by(["doc_id", "token"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in counts], ["doc_id", "token", "weight"]
    )
