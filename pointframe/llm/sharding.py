"""Shuffle rows uniformly into shards of exact sizes using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each source partition to each target
follow a multivariate hypergeometric distribution. Sampling those counts first leaves only local
work: permute every source partition, send consecutive runs of it to the targets, and permute every
target (Gustedt, "Efficient sampling of random permutations", 2008).

A target is a *cell*, a contiguous range of one shard's slots, so no task has to hold a whole shard.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from pointframe.functions.values import truncating_div
from pointframe.llm.frames import (
    comparable_columns,
    rank_by_hash,
    checkpoint_if_nondeterministic,
    checkpoint_and_clean_shuffle,
    passthrough_struct,
)
from pointframe.plans.joins import lookup_join


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    max_partitions: int = 1024,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns giving each row's position in a uniformly random permutation.

    Shard sizes differ by at most one row, and slots are consecutive from 0. Randomness comes from
    hashing the rows with ``seed``, so the result is independent of the cluster and of task retries.
    The input is read more than once, so random or time-dependent input is checkpointed first.

    Every row gets a unique position, including duplicates and rows with nulls, and duplicates are
    shuffled like any other rows. Existing ``shard`` or ``slot`` columns are replaced, and empty
    input returns no rows.

    ``max_partitions`` bounds both dimensions of the matrix, the only data held on the driver.
    Partitions larger than ``rows_per_task`` are permuted by several tasks, with the same result.
    """
    if min(n_shards, max_partitions, rows_per_task) < 1:
        raise ValueError("n_shards, max_partitions and rows_per_task must be positive")
    df = checkpoint_if_nondeterministic(df)
    n_sources = min(math.isqrt(df.count()) // 4 + 1, max_partitions)
    cells_per_shard = max(n_sources // n_shards, 1)

    hashed = df.select(
        passthrough_struct(df, ("shard", "slot")), _row_hash(df, seed).alias("luck")
    )
    hashed = _salt_duplicate_rows(hashed, rows_per_task)
    with_source = hashed.withColumn(
        "source", pmod(xxhash64("luck"), lit(n_sources)).cast("int")
    )
    source_sizes = np.zeros(n_sources, np.int64)
    for source, size in with_source.groupBy("source").count().collect():
        source_sizes[source] = size
    cell_sizes = np.array(
        [
            _even_split_sizes(size, cells_per_shard)
            for size in _even_split_sizes(source_sizes.sum(), n_shards)
        ]
    )
    matrix = communication_matrix(
        source_sizes, cell_sizes.ravel(), np.random.default_rng(seed)
    )

    ranked_in_source = rank_by_hash(
        with_source, "source", int(source_sizes.max()) // rows_per_task + 1
    )
    with_target = _with_cell(ranked_in_source, matrix).withColumn(
        "luck", xxhash64("luck", "rank")
    )
    ranked_in_cell = rank_by_hash(
        with_target,
        "cell",
        int(cell_sizes.max()) // rows_per_task + 1,
        ["source", "rank"],
    )
    cell_offsets = _array_literal((cell_sizes.cumsum(axis=1) - cell_sizes).ravel())
    return ranked_in_cell.select(
        "row.*",
        truncating_div("cell", cells_per_shard).cast("int").alias("shard"),
        (cell_offsets[col("cell")] + col("rank")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_into_shards`` as one new Parquet folder per shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source sends to each target under a uniformly random permutation."""
    remaining_capacity = target_sizes.copy()
    matrix = []
    for size in source_sizes:
        matrix.append(_sample_hypergeometric(remaining_capacity, size, rng))
        remaining_capacity -= matrix[-1]
    return np.array(matrix)


def _sample_hypergeometric(
    category_sizes: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count per category.

    NumPy's built-in sampler is limited to 10^9 items. This one adds or removes items with binomial
    draws until the sample size is exact. Each step treats all items equally, so all subsets of that
    size are equally likely.
    """
    counts = np.zeros_like(category_sizes)
    while delta := n_draws - counts.sum():
        pool = category_sizes - counts if delta > 0 else counts
        counts += np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return counts


def _salt_duplicate_rows(hashed: DataFrame, rows_per_task: int) -> DataFrame:
    """Salt each duplicate row's hash (``luck``) with its rank, so that duplicates are shuffled independently."""
    duplicate_hashes = checkpoint_and_clean_shuffle(
        hashed.groupBy("luck").count().filter("count > 1"), "repeated-hashes"
    )
    if duplicate_hashes.isEmpty():
        return hashed
    duplicates = lookup_join(
        hashed, duplicate_hashes, "luck", "inner"
    ).withColumnRenamed("luck", "content")
    # Duplicates are interchangeable, so any order works once it is checkpointed to be stable across task retries.
    with_sort_key = checkpoint_and_clean_shuffle(
        duplicates.withColumn("luck", xxhash64(monotonically_increasing_id())),
        "repeated-rows",
    )
    ranked = rank_by_hash(
        with_sort_key, "content", truncating_div("count", rows_per_task) + 1
    )
    salted = checkpoint_and_clean_shuffle(
        ranked.select("row", xxhash64("content", "rank").alias("luck")),
        "numbered-copies",
    )
    return lookup_join(hashed, duplicate_hashes, "luck", "anti").unionByName(salted)


def _with_cell(ranked: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add each row's target ``cell``, using binary search to find the run that contains its rank."""
    run_starts = _array_literal(matrix.cumsum(axis=1) - matrix)
    runs = ranked.sparkSession.range(1, numPartitions=1).select(
        posexplode(run_starts).alias("source", "starts")
    )
    result = ranked.join(broadcast(runs), "source").withColumn("cell", lit(0))
    for bit in reversed(range((matrix.shape[1] - 1).bit_length())):
        candidate_cell = col("cell") + (1 << bit)
        should_advance = get("starts", candidate_cell) <= col("rank")
        result = result.withColumn(
            "cell", when(should_advance, candidate_cell).otherwise(col("cell"))
        )
    return result


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Hash each row with ``seed``. Null indicators are included because Spark's hash skips nulls."""
    columns = comparable_columns(df)
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def _even_split_sizes(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from JSON in a single call, regardless of its length."""
    schema = "array<" * values.ndim + "bigint" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist(), separators=(",", ":"))), schema)
