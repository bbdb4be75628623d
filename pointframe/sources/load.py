"""Load points for multiple measurements and databases in a fixed number of Spark jobs.

The input is materialized once in a working table. Types are inferred and validated per *shape* (a set
of typed keys), since there are far fewer shapes than rows. Each row is then joined to its shape's
validation result and slot mapping, and a single job writes all tables. Tables, new columns and
rejected rows are published in one commit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    struct,
    when,
)

from pointframe.filesystem import safe_folder_name_column
from pointframe.functions.time import as_timestamp, utc_day
from pointframe.functions.values import quoted
from pointframe.model import POINT_COLUMNS, SLOT_BY_COLUMN_TYPE, TAG
from pointframe.operators.schema import (
    CONFLICT,
    SHAPE_ID,
    first_conflict,
    reject_batches,
    explode_shape_columns,
    split_valid_and_rejected,
    with_shape_id,
)
from pointframe.plans.execution import (
    single_partition_if_tiny,
    run_concurrently,
    codegen_barrier_sql,
)
from pointframe.plans.joins import lookup_join
from pointframe.plans.scratch import working_table
from pointframe.sources.database import COLUMN_KEY, REJECTS, TABLE_KEY, TABLES, Database
from pointframe.sources.slots import (
    slot_element_sql,
    slot_lists_sql,
    slot_type,
    used_slots,
    with_slots,
)
from pointframe.sources.store import StagedChange, WriteId, small_write_task_count

_LAYOUT_COLUMNS = ("_table", "_positions", "_overflow")


@dataclass(frozen=True)
class PointLoader:
    """Loader for a single write; see ``write_validated`` for the options.

    Each row's ``database`` column holds the directory name of its target database.
    """

    target: Database
    order: Sequence[str]
    accept_partial: bool | Column = True
    write_id: WriteId | None = None
    add_columns: bool = True

    def store(
        self,
        points_df: DataFrame,
        previous_rejects_df: DataFrame | None = None,
        extra_change: StagedChange = StagedChange(),
    ) -> DataFrame:
        """Write the points and return the rejected rows.

        ``previous_rejects_df`` is rewritten with the new rejects, and ``extra_change`` is included in the commit.
        """
        with (
            working_table(with_shape_id(points_df, TABLE_KEY), "load") as input_df,
            working_table(
                explode_shape_columns(input_df, self.order, TABLE_KEY), "shapes"
            ) as shapes_df,
            working_table(
                self._layouts(single_partition_if_tiny(shapes_df)), "layouts"
            ) as layouts_df,
        ):
            valid_df, rejects_df = split_valid_and_rejected(
                lookup_join(input_df, layouts_df.drop("_columns"), SHAPE_ID).drop(
                    SHAPE_ID
                )
            )
            rejects_df = rejects_df.drop(*_LAYOUT_COLUMNS)
            if self.accept_partial is not True:
                valid_df, rejects_df = reject_batches(
                    valid_df, rejects_df, self.order, self.accept_partial
                )
            if previous_rejects_df is not None:
                rejects_df = rejects_df.unionByName(
                    previous_rejects_df, allowMissingColumns=True
                )
            columns_df = single_partition_if_tiny(layouts_df).select(inline("_columns"))
            writes = [
                partial(
                    self._stage_rows,
                    valid_df,
                    columns_df,
                    small_write_task_count(input_df),
                ),
                partial(
                    self.target.stage,
                    REJECTS,
                    rejects_df.hint("rebalance", "database"),
                    arranged=True,
                ),
                partial(
                    self.target.stage_columns,
                    columns_df.filter("is_new").drop("is_new").distinct(),
                ),
            ]
            changes = run_concurrently(self.target.spark, writes)
        staged_rejects_df = self.target.read_parts(
            self.target.staged_parts(REJECTS), rejects_df.drop("database").schema
        )
        self.target.commit([*changes, extra_change], self.write_id)
        return staged_rejects_df

    def _layouts(self, shapes_df: DataFrame) -> DataFrame:
        """Return one row per shape with its schema conflict, the position of each slot's value, and its columns."""
        existing_df = self.target.stored_columns()
        columns_df = existing_df.withColumn("is_new", lit(False))
        if self.add_columns:
            first_type = F.min(struct("first_use", "found_type"))["found_type"].alias(
                "column_type"
            )
            new_columns_df = (
                shapes_df.groupBy(*COLUMN_KEY)
                .agg(first_type)
                .join(existing_df, list(COLUMN_KEY), "anti")
            )
            columns_df = columns_df.unionByName(
                with_slots(new_columns_df, existing_df, TABLE_KEY).withColumn(
                    "is_new", lit(True)
                )
            )
        has_slot = isnotnull("slot")
        return (
            shapes_df.join(columns_df, list(COLUMN_KEY), "left")
            .groupBy(SHAPE_ID)
            .agg(
                first_conflict().alias(CONFLICT),
                safe_folder_name_column(F.min("measurement")).alias("_table"),
                map_from_entries(
                    collect_list(when(has_slot, struct("slot", "position")))
                ).alias("_positions"),
                collect_list(when(~has_slot, col("column_name"))).alias("_overflow"),
                collect_list(
                    when(isnotnull("is_new"), struct(*columns_df.columns))
                ).alias("_columns"),
            )
            .withColumn("_positions", expr(slot_lists_sql("_positions")))
        )

    def _stage_rows(
        self, valid_df: DataFrame, columns_df: DataFrame, n_salt_buckets: int | None
    ) -> StagedChange:
        """Stage rows with one shuffle by table and day. Skewed days are split by AQE, or by salting for small loads."""
        origin_sql = ", ".join(
            quoted(name) for name in self.order if name not in POINT_COLUMNS
        )
        select_exprs = [
            *TABLE_KEY,
            f"{codegen_barrier_sql('_table')} AS table",
            "time_ns",
            *_slot_values(used_slots(columns_df)),
        ]
        rows_df = valid_df.selectExpr(
            *select_exprs, *[f"struct({origin_sql}) AS origin"] * bool(origin_sql)
        )
        rows_df = rows_df.withColumns(
            {"time": as_timestamp("time_ns"), "day": utc_day("time_ns")}
        )
        if n_salt_buckets:
            parallelism = self.target.spark.sparkContext.defaultParallelism
            rows_df = rows_df.repartition(
                parallelism,
                *TABLES.partition_by,
                pmod(F.hash("time_ns"), lit(n_salt_buckets)),
            )
        else:
            rows_df = rows_df.hint("rebalance", *TABLES.partition_by)
        return self.target.stage(TABLES, rows_df, arranged=True)


def _slot_values(slots: Sequence[str | None]) -> Iterator[str]:
    for slot in slots:
        position = slot and slot_element_sql("_positions", slot)
        if slot is None:
            for map_column in ("tags", "fields"):
                yield f"map_filter({map_column}, (_key, _value) -> array_contains(_overflow, _key)) AS more_{map_column}"
        elif slot_type(slot) == TAG:
            yield f"get(map_values(tags), {position}) AS {slot}"
        else:
            yield f"get(map_values(fields), {position} - size(tags)).{SLOT_BY_COLUMN_TYPE[slot_type(slot)]} AS {slot}"
