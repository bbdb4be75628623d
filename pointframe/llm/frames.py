"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    sha2,
    shiftright,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.types import StructType

from pointframe.functions.values import ColumnOrName, quoted
from pointframe.plans.joins import broadcast_if_small, lookup_join
from pointframe.plans.scratch import materialize

_TRANSFER_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextAnnotator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.StructArray]]


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col(quoted(id_col)).cast("bigint").alias("doc_id"),
        col(quoted(text_col)).cast("string").alias("text"),
    )


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row for each id, comparing columns in order.

    Checks for duplicate ids first to avoid shuffling full rows when the key is already unique.
    """
    non_null_df = df.filter(isnotnull(id_col))
    if non_null_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null_df
    max_row = max_by(struct("*"), struct(*comparable_columns(df)))
    return (
        non_null_df.groupBy(id_col).agg(max_row.alias("greatest")).select("greatest.*")
    )


def comparable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, serializing maps and variants to JSON so that Spark can sort and hash them."""
    return [
        (
            to_json(quoted(name))
            if "map<" in dtype or dtype == "variant"
            else col(quoted(name))
        )
        for name, dtype in df.dtypes
    ]


def passthrough_struct(df: DataFrame, exclude_cols: Sequence[str] = ()) -> Column:
    """Pack all columns except ``exclude_cols`` into a struct named ``row`` for an operator to pass through."""
    excluded_names = {name.lower() for name in exclude_cols}
    return struct(
        *(quoted(name) for name in df.columns if name.lower() not in excluded_names)
    ).alias("row")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    The JVM and Python each hold several copies of the in-flight batch outside the heap that Spark tracks.
    """
    if spark.conf.get(_TRANSFER_LIMIT, None) is None:
        spark.conf.set(_TRANSFER_LIMIT, _TRANSFER_BYTES)


def annotate(
    df: DataFrame, text_col: str, annotator: TextAnnotator, schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``annotator`` to batches containing only ``text``.

    All other columns stay in the JVM, regardless of type.
    """

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return annotator(pa.record_batch({"text": batch}) for batch in batches)

    limit_arrow_batch_size(df.sparkSession)
    annotation_schema = StructType.fromDDL(schema)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    annotation = arrow_udf(annotate_batches, annotation_schema).asNondeterministic()(
        col(quoted(text_col)).cast("string")
    )
    return df.select(
        passthrough_struct(df, annotation_schema.names), annotation.alias("verdict")
    ).select("row.*", "verdict.*")


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def digest(data: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, for use as a join or grouping key."""
    return unhex(substring(sha2(data, 256), 1, 32))


def checkpoint_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    A multi-step job then only needs enough disk for its largest step, and losing an executor
    requires recomputing at most the current step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_if_nondeterministic(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` if its plan is nondeterministic or uses the current time, so all reads see the same rows."""
    plan = df._jdf.queryExecution().analyzed()
    current_time_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    ).CURRENT_LIKE()
    return (
        df
        if plan.deterministic() and not plan.containsPattern(current_time_pattern)
        else checkpoint_and_clean_shuffle(df, "input")
    )


def rank_by_hash(
    df: DataFrame, group_col: str, n_buckets: int | Column, ties: Sequence[str] = ()
) -> DataFrame:
    """Add or replace a zero-based ``rank`` per group, ordered by the 64-bit hash column ``luck``, then ``ties``.

    Each group is split into ``n_buckets`` hash ranges that are ranked in parallel, without affecting the result.
    """
    if isinstance(n_buckets, int) and n_buckets == 1:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy("luck", *ties)
        )
        return df.withColumn("rank", row_number.cast("bigint") - 1)
    bucketed = df.withColumn(
        "slice", shiftright(shiftright("luck", 32) * n_buckets, 32)
    )
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("slice")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy(group_col, "slice")
        .count()
        .select(group_col, "slice", offset.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_col, "slice").orderBy("luck", *ties)
        )
        - 1
    )
    ranked = bucketed.join(bucket_offsets, [group_col, "slice"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )
    return ranked.drop("slice", "earlier")


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a duplicated ``digest``, along with its group's smallest id as ``original``."""
    groups = digests.filter(isnotnull("digest")).groupBy("digest")
    duplicate_digests = (
        groups.agg(F.min("doc_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = lookup_join(
        digests,
        checkpoint_and_clean_shuffle(duplicate_digests, "shared-digests"),
        "digest",
        "inner",
    )
    return checkpoint_and_clean_shuffle(
        duplicates.select("doc_id", "original"), "copies"
    )


def drop_exact_duplicates(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop the duplicates identified by ``find_exact_duplicates``, keeping each group's original."""
    return texts.join(
        broadcast_if_small(duplicates.filter("doc_id != original").select("doc_id")),
        "doc_id",
        "anti",
    )
