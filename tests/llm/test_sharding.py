import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, expr, greatest, lit

from pointframe.llm.frames import checkpoint_if_nondeterministic
from pointframe.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import sorted_rows


@pytest.mark.parametrize(
    ("n_rows", "n_shards"), [(0, 4), (3, 16), (1_000, 1), (50_003, 16)]
)
def test_shards_are_balanced_and_slots_are_contiguous(spark, n_rows, n_shards):
    sharded = shuffle_into_shards(spark.range(n_rows), n_shards).collect()
    sizes = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
    assert sorted(row.id for row in sharded) == list(range(n_rows))
    assert sorted((row.shard, row.slot) for row in sharded) == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    df = spark.range(20_000)
    sharded = sorted_rows(shuffle_into_shards(df, 4))
    assert (
        sharded
        == sorted_rows(shuffle_into_shards(df.repartition(5), 4))
        != sorted_rows(shuffle_into_shards(df, 4, 1))
    )
    assert sharded == sorted_rows(shuffle_into_shards(df, 4, rows_per_task=100))
    cell_counts = Counter(
        (row_id // 2_000, shard, slot // 1_000) for row_id, shard, slot in sharded
    )
    chi_squared = sum((n - 100) ** 2 / 100 for n in cell_counts.values())
    assert len(cell_counts) == 200 and 110 < chi_squared < 240


def test_duplicate_rows_are_sharded_independently(spark):
    duplicated_df = spark.range(8_000).select(col("id") % 4_000).toDF("id")
    sharded = sorted_rows(shuffle_into_shards(duplicated_df, 4))
    assert [row_id for row_id, _, _ in sharded] == sorted([*range(4_000)] * 2)
    assert (
        900
        < sum(
            first[1] == second[1] for first, second in zip(sharded[::2], sharded[1::2])
        )
        < 1_100
    )


@pytest.mark.usefixtures("either_join")
def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    skewed_df = spark.range(12_000).select(greatest("id", lit(3_999)).alias("id"))
    sharded = sorted_rows(shuffle_into_shards(skewed_df, 8, rows_per_task=500))
    assert sorted(position for _, *position in sharded) == [
        [shard, slot] for shard in range(8) for slot in range(1_500)
    ]
    duplicate_counts = Counter(shard for row_id, shard, _ in sharded if row_id == 3_999)
    assert duplicate_counts.total() == 4_000 and all(
        430 < duplicate_counts[shard] < 570 for shard in range(8)
    )
    assert sharded == sorted_rows(shuffle_into_shards(skewed_df.repartition(3), 8))


@pytest.mark.parametrize("extra", ["current_timestamp()", "uuid()"])
def test_slots_are_contiguous_with_nondeterministic_columns(spark, extra):
    df = spark.range(2_000)
    sharded = shuffle_into_shards(
        df.withColumn("extra", expr(extra)).filter("id >= 0"), 4
    )
    assert sorted_rows(sharded, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(500)
    ]
    assert checkpoint_if_nondeterministic(df) is df


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(5)
    sources = np.array([4, 0, 6])
    targets = np.array([3, 7])
    observed_counts = Counter(
        communication_matrix(sources, targets, rng)[0, 0] for _ in range(4_000)
    )
    for n in range(4):
        assert observed_counts[n] / 4_000 == pytest.approx(
            math.comb(3, n) * math.comb(7, 4 - n) / math.comb(10, 4), abs=0.025
        )


def test_communication_matrix_is_exact_for_a_trillion_rows():
    sources = np.full(100, 10**10)
    targets = np.full(40, 25 * 10**9)
    matrix = communication_matrix(sources, targets, np.random.default_rng(6))
    assert (
        (matrix.sum(axis=1) == sources).all()
        and (matrix.sum(axis=0) == targets).all()
        and matrix.min() > 0
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        (None, None, 1),
        (None, None, 1),
        (1, "", None),
        (1, "x" * 500_000, 2),
        (2, None, 3),
    ]
    docs = create_local_dataframe(spark, rows, "rank bigint, source string, shard int")
    docs = docs.withColumn("row", create_map(lit(1), "rank"))
    write_shards(shuffle_into_shards(docs, 2), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_rows(written, "rank", "source") == sorted_rows(docs, "rank", "source")
    assert sorted_rows(written, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
