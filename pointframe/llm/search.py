"""Exact top-k vector search with pruning based on multi-resolution segment statistics.

When two vectors are split into the same segments, their squared distance within each is at least
the segment length times the sum of the squared differences of their means and standard deviations
(Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).
Finer segments give a tighter but more expensive bound. Candidates are therefore tested from coarse
to fine against the query's current k-th best result, and only unpruned ones are scored exactly.

Queries and vectors are partitioned into blocks. Each task searches one vector block for one query
block and emits up to ``k`` rows per query.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pointframe.functions.values import quoted
from pointframe.llm.frames import deduplicate_by_id, checkpoint_and_clean_shuffle

METRICS = ("inner_product", "squared_distance")

_MIN_BLOCK_ROWS = 256
_QUERIES_PER_TILE = 256
_FIRST_TILE_ROWS = 32
_MOST_TILE_ROWS = 2048
_VALUES_PER_GATHER = 1 << 17
# While more than this fraction of a tile's pairs remains, computing all bounds with a matrix product is faster.
_DENSITY_THRESHOLD = 1 / 32
# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
# An inner product is at most the larger squared norm, and a squared distance at most four times that.
_MAX_SCORE_BY_TYPE = {"bigint": 9.2e18, "double": 1e300}


class _VectorBlock(NamedTuple):
    """Vectors sorted by id. ``levels`` holds their segment statistics, coarse to fine."""

    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]

    def part(self, start: int, end: int) -> Self:
        *columns, levels = self
        return _VectorBlock(
            *(column[start:end] for column in columns),
            [level[start:end] for level in levels],
        )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return up to ``k`` nearest vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Results are ranked by highest ``inner_product`` or lowest ``squared_distance``, with ties broken
    by the smaller id. A query never matches the vector with its own id. If both tables hold
    integers, scores are exact integers. Shorter vectors are zero-padded.

    A vector is excluded if it is null, has a null or non-finite component, or has a norm large
    enough to overflow a 64-bit score. Rows with a null id are dropped, duplicate ids keep the
    greatest row, and empty input returns no rows.
    ``block_values`` is the number of components per block, which bounds memory use per task.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive, and the metric one of {METRICS}")
    element_types = (
        table.schema[vector_col].dataType.elementType for table in (queries, vectors)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    max_squared_norm = _MAX_SCORE_BY_TYPE[numeric_type] / (
        1 if metric == "inner_product" else 4
    )
    queries, vectors = (
        _prepare_vectors(table, id_col, vector_col, numeric_type, max_squared_norm)
        for table in (queries, vectors)
    )
    n_query_blocks = _count_blocks(queries, block_values, 1)
    target_tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = _count_blocks(vectors, block_values, target_tasks // n_query_blocks)

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("id"), lit(n_blocks)).cast("int")

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    replicated_queries = queries.withColumn(
        "query_block", hash_to_block(n_query_blocks)
    ).withColumn("row_block", explode_block_ids(n_row_blocks))
    replicated_vectors = vectors.withColumn(
        "query_block", explode_block_ids(n_query_blocks)
    ).withColumn("row_block", hash_to_block(n_row_blocks))
    block_pairs = replicated_queries.groupBy("query_block", "row_block").cogroup(
        replicated_vectors.groupBy("query_block", "row_block")
    )
    candidates = block_pairs.applyInArrow(
        lambda left, right: _search_block_pair(left, right, k, metric),
        f"query_id bigint, vec_id bigint, loss {numeric_type}",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("loss", "vec_id"))
    score = 0 - col("loss") if metric == "inner_product" else col("loss")
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    ).filter(col("rank") <= k)


def _prepare_vectors(
    table: DataFrame,
    id_col: str,
    vector_col: str,
    numeric_type: str,
    max_squared_norm: float,
) -> DataFrame:
    vectors = table.select(
        col(quoted(id_col)).cast("bigint").alias("id"),
        col(quoted(vector_col)).cast(f"array<{numeric_type}>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, value: total + value.cast("double") * value
    )
    return checkpoint_and_clean_shuffle(
        deduplicate_by_id(vectors.filter(squared_norm <= max_squared_norm), "id"),
        "vectors",
    )


def _count_blocks(vectors: DataFrame, block_values: int, target_blocks: int) -> int:
    n_rows, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(
        n_rows * (n_dims or 1) // block_values + 1,
        min(target_blocks, n_rows // _MIN_BLOCK_ROWS),
    )


def _build_block(rows: pa.Table, n_dims: int) -> _VectorBlock:
    rows = rows.sort_by("id")
    components = pc.list_flatten(rows["vector"]).to_numpy()
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    values = np.zeros((len(rows), n_dims), components.dtype)
    values[np.arange(n_dims) < sizes[:, None]] = components
    floats, levels = values.astype(np.float64), []
    for length in (1 << np.arange(1, n_dims.bit_length(), 2))[::-1]:
        segments = np.pad(floats, [(0, 0), (0, -n_dims % length)]).reshape(
            len(rows), -(-n_dims // length), length
        )
        levels.append(
            np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
    return _VectorBlock(
        rows["id"].to_numpy(), values, np.einsum("ij,ij->i", values, values), levels
    )


def _search_block_pair(
    query_rows: pa.Table, vector_rows: pa.Table, k: int, metric: str
) -> pa.Table:
    """Return each query's ``k`` rows with the lowest *loss*: the squared distance or negated inner product."""
    n_dims = max(
        pc.max(pc.list_value_length(rows["vector"])).as_py() or 0
        for rows in (query_rows, vector_rows)
    )
    queries = _build_block(query_rows, n_dims)
    vectors = _build_block(vector_rows, n_dims)
    starts = range(0, max(len(queries.ids), 1), _QUERIES_PER_TILE)
    return pa.concat_tables(
        _search_tiles(
            queries.part(start, start + _QUERIES_PER_TILE), vectors, k, metric
        )
        for start in starts
    )


def _search_tiles(
    queries: _VectorBlock, vectors: _VectorBlock, k: int, metric: str
) -> pa.Table:
    """Scan the vectors in tiles of increasing size, so that pruning thresholds are established early."""
    dtype = vectors.values.dtype
    sentinel = np.inf if dtype.kind == "f" else np.iinfo(dtype).max
    best_losses = np.full((len(queries.ids), k), sentinel, dtype)
    best_ids = np.zeros((len(queries.ids), k), np.int64)
    start, n_rows = 0, _FIRST_TILE_ROWS
    while start < len(vectors.ids):
        tile = vectors.part(start, start + n_rows)
        thresholds = best_losses[:, -1]
        query_indices, vector_indices = _survivors(
            queries, tile, thresholds.astype(np.float64), metric
        )
        losses = -_paired_dot_products(
            queries.values, tile.values, query_indices, vector_indices
        )
        if metric == "squared_distance":
            losses = np.maximum(
                queries.squared_norms[query_indices]
                + tile.squared_norms[vector_indices]
                + 2 * losses,
                0,
            )
        is_better = losses < thresholds[query_indices]
        merged_query_indices = np.append(
            np.repeat(np.arange(len(thresholds)), k), query_indices[is_better]
        )
        losses = np.append(best_losses, losses[is_better])
        ids = np.append(best_ids, tile.ids[vector_indices[is_better]])
        order = np.lexsort((ids, losses, merged_query_indices))
        top_indices = order[
            np.searchsorted(merged_query_indices[order], np.arange(len(thresholds)))[
                :, None
            ]
            + np.arange(k)
        ]
        best_losses = losses[top_indices]
        best_ids = ids[top_indices]
        start = start + n_rows
        n_rows = min(2 * n_rows, _MOST_TILE_ROWS)
    is_filled = best_losses < sentinel
    query_ids = np.repeat(queries.ids, is_filled.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": best_ids[is_filled],
            "loss": best_losses[is_filled],
        }
    )


def _survivors(
    queries: _VectorBlock, tile: _VectorBlock, bars: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of pairs not pruned by the per-query loss thresholds in ``bars``.

    Segment statistics have the same norm as their vector, so the lower bound on the squared distance
    is the sum of the squared norms minus twice the dot product of the statistics.
    """
    squared_norm_sums = np.add.outer(
        queries.squared_norms, tile.squared_norms, dtype=np.float64
    )
    max_squared_distance = (
        bars[:, None]
        if metric == "squared_distance"
        else squared_norm_sums + 2 * bars[:, None]
    )
    min_product = (
        squared_norm_sums * (1 - _ROUNDING_TOLERANCE) - max_squared_distance
    ) / 2
    is_candidate = np.not_equal.outer(queries.ids, tile.ids)
    for query_stats, tile_stats in zip(queries.levels, tile.levels, strict=True):
        if np.count_nonzero(is_candidate) > _DENSITY_THRESHOLD * is_candidate.size:
            is_candidate &= query_stats @ tile_stats.T >= min_product
        else:
            pairs = np.nonzero(is_candidate)
            is_candidate[pairs] = (
                _paired_dot_products(query_stats, tile_stats, *pairs)
                >= min_product[pairs]
            )
    return np.nonzero(is_candidate)


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = _VALUES_PER_GATHER // max(left.shape[1], 1) + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return products
