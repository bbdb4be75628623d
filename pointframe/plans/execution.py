"""Execution helpers for tuning parallelism, avoiding recomputation and limiting driver collects."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pointframe.functions.values import quoted

Result = TypeVar("Result")

# A Parquet row group or a gzipped file of about this size is read by a single task.
_UNSPLITTABLE_BYTES = 128 << 20
# Below this input size, the overhead of an extra task outweighs its benefit.
_MIN_TASK_BYTES = 128 << 10
_MAX_CONCURRENT_JOBS = 12


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for_small_input(
    df: DataFrame, task_bytes: int = _MIN_TASK_BYTES
) -> int | None:
    """Return the task count for a small input, or None if it is large enough to keep every core busy."""
    # The planner multiplies size estimates at joins, so the total source size is often more accurate.
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    read_bytes = sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = min(estimated_bytes(df), read_bytes)
    return (
        min(n_cores, size_bytes // task_bytes + 1)
        if size_bytes < n_cores * _UNSPLITTABLE_BYTES
        else None
    )


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work, such as parsing.

    Large inputs are returned unchanged, without a shuffle. So are streams, which have no size
    estimate, unless ``sized_like`` provides one, for example from a batch read of the same source.
    """
    sizing_df = df if sized_like is None else sized_like
    n_tasks = None if sizing_df.isStreaming else tasks_for_small_input(sizing_df)
    return df if n_tasks in (None, 1) else df.repartition(n_tasks)


def single_partition_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce to one partition only if the input is tiny, so aggregations and windows need no shuffle."""
    return df.coalesce(1) if tasks_for_small_input(df) == 1 else df


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters reuse the result.

    Catalyst pushes a filter below a projection by inlining the projection's expressions,
    which are then evaluated once per reference. A generator blocks this predicate pushdown.
    """
    struct_array = array(
        struct(*(column.alias(name) for name, column in columns.items()))
    )
    passthrough = (quoted(name) for name in df.columns if name not in columns)
    return df.select(*passthrough, inline(struct_array))


def codegen_barrier_sql(expr: str) -> str:
    """Wrap a SQL expression in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen turns a wide projection into one method that is too large to JIT-compile and runs
    many times slower. A projection containing a lambda is generated separately, in short methods.
    """
    return f"get(transform(array({expr}), _same -> _same), 0)"


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a schema. Raise ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the input has more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from constant rows as a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
