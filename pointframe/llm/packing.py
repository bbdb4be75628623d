"""Best-two-fit bin packing of document pieces into training sequences.

A sequence is filled greedily, longest piece first. Its smallest piece is then swapped for the two
unpacked pieces that best fit the resulting free space, if that improves utilization (Friesen and
Langston, "Analysis of a compound bin packing algorithm", 1991).

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length
histogram, whose size depends only on the capacity. Spark then ranks the pieces within each length
and joins them to their placements. The result is the same as packing all pieces on one machine.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pointframe.llm.frames import (
    rank_by_hash,
    checkpoint_and_clean_shuffle,
    passthrough_struct,
)
from pointframe.plans.execution import create_local_dataframe
from pointframe.plans.joins import broadcast_if_small, lookup_join

# Swaps consume small pieces that later sequences may need. A plan is therefore built for each of these minimum
# lengths for swapped-in pieces, as fractions of the capacity, and the one with the fewest sequences is used.
EXCHANGE_FLOORS = (0, 1 / 16, 1 / 6, 1 / 4)

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint, at bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, each piece's position in a sequence of ``capacity`` tokens.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Offsets and sequence
    ids are zero-based with no gaps. ``key_cols`` break ties between pieces of equal length, so the
    result does not depend on the cluster. Duplicate rows are placed separately, and empty input
    returns no rows.
    """
    row_struct = passthrough_struct(pieces, ("sequence_id", "offset"))
    rows = checkpoint_and_clean_shuffle(
        pieces.select(
            row_struct, col("length").cast("bigint"), struct(*key_cols).alias("key")
        ),
        "pieces",
    )
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in rows.groupBy(length_or_zero).count().collect():
        histogram[length] = n_pieces
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    placements = create_local_dataframe(
        pieces.sparkSession, _generate_placements(histogram), _PLACEMENT_SCHEMA
    )
    relative_rank = col("rank") - col("first_rank")
    return (
        lookup_join(_rank_within_length(rows, histogram), placements, "length", "inner")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", relative_rank, col("per_sequence"))
            ).alias("sequence_id"),
            (col("at") + relative_rank % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus their ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: np.ndarray, min_swap_length: int = 1
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of consecutive sequences that use it.

    ``histogram[n]`` is the number of pieces of length ``n``, and its last index is the capacity.
    Pieces shorter than ``min_swap_length`` are never swapped in.
    """
    unpacked = histogram.copy()
    while len(lengths := np.flatnonzero(unpacked)):
        required, free_space, n_candidates = Counter(), len(unpacked) - 1, len(lengths)
        while n_candidates:
            length = int(lengths[n_candidates - 1])
            required[length] = min(int(unpacked[length]), free_space // length)
            free_space -= required[length] * length
            n_candidates = min(
                n_candidates - 1, np.searchsorted(lengths, free_space, "right")
            )
        pattern = required
        if free_space and required.total() > 1:
            smallest = min(required)
            available = unpacked.copy()
            available[list(required)] -= list(required.values())
            available[:min_swap_length] = 0
            if sum(pair := _best_fit_pair(available, free_space + smallest)) > smallest:
                required = required + Counter(pair)
                pattern = required - Counter([smallest])
        repeats = (
            min(
                (int(unpacked[length]) - required[length]) // n
                for length, n in pattern.items()
            )
            + 1
        )
        unpacked[list(pattern)] -= [repeats * n for n in pattern.values()]
        yield pattern, repeats


def _best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``. Ties go to the most balanced pair, to conserve small pieces."""
    lengths = np.repeat(np.arange(free_space), np.minimum(available[:free_space], 2))
    partner_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    candidates = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not len(candidates):
        return ()
    best = candidates[
        np.argmax(lengths[candidates] + lengths[partner_indices[candidates]])
    ]
    return int(lengths[best]), int(lengths[partner_indices[best]])


def _generate_placements(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each length in each packing pattern, with the rank range of its pieces."""
    plans = (
        list(best_two_fit(histogram, int(fraction * (len(histogram) - 1))))
        for fraction in EXCHANGE_FLOORS
    )
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in min(
        plans, key=lambda plan: sum(repeats for _, repeats in plan)
    ):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * n, n, first_sequence, offset
            next_rank[length] += repeats * n
            offset += n * length
        first_sequence += repeats


def _rank_within_length(rows: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the ``n`` pieces of each length from 0, using window partitions of about ``sqrt(n)`` rows."""
    slice_counts = (
        (length, math.isqrt(n)) for length, n in enumerate(histogram.tolist()) if n
    )
    slice_lookup = broadcast_if_small(
        create_local_dataframe(
            rows.sparkSession, slice_counts, "length bigint, n_slices bigint"
        )
    )
    hashed = rows.join(slice_lookup, "length").withColumn("luck", xxhash64("key"))
    return rank_by_hash(hashed, "length", col("n_slices"), ["key"])
