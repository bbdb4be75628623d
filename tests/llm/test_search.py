import math

import numpy as np
import pytest

from pointframe.llm import search
from pointframe.llm.search import METRICS, top_k
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import assert_same_rows, get_physical_plan


def brute_force_top_k(queries, vectors, k, metric):
    for query_id, query in queries.items():
        candidates = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id != query_id
        }
        if metric == "inner_product":
            ranked = sorted(
                ((query @ v).item(), -vec_id) for vec_id, v in candidates.items()
            )[::-1]
        else:
            ranked = sorted(
                (((query - v) ** 2).sum().item(), vec_id)
                for vec_id, v in candidates.items()
            )
        yield from (
            (query_id, rank, abs(vec_id), score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def table(spark, vectors, element_type="bigint"):
    rows = ((vec_id, vector.tolist(), "clash") for vec_id, vector in vectors.items())
    return create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, score string"
    )


@pytest.mark.parametrize("metric", METRICS)
def test_integer_scores_and_ties_match_brute_force_across_blocks(spark, metric):
    values = np.random.default_rng(1).integers(-2, 3, (900, 7))
    values[300:600] = values[0]
    vectors = dict(enumerate(values))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    actual = top_k(
        table(spark, queries), table(spark, vectors), 5, metric, block_values=1_000
    )
    assert_same_rows(actual, brute_force_top_k(queries, vectors, 5, metric))
    assert "Cartesian" not in get_physical_plan(
        actual
    ) and "Broadcast" not in get_physical_plan(actual)


@pytest.mark.parametrize("metric", METRICS)
def test_float_scores_match_brute_force(spark, metric):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.normal(size=(600, 48)).cumsum(axis=1)))
    queries = {
        1_000 + i: vector
        for i, vector in enumerate(rng.normal(size=(20, 48)).cumsum(axis=1))
    }
    actual = top_k(
        table(spark, queries, "double"), table(spark, vectors, "double"), 3, metric
    )
    assert_same_rows(actual, brute_force_top_k(queries, vectors, 3, metric))


def test_bounds_prune_most_candidates_when_segments_differ(spark, monkeypatch):
    random_walks = dict(
        enumerate(np.random.default_rng(3).normal(size=(4_000, 64)).cumsum(axis=1))
    )
    rows = table(spark, random_walks, "double").toDF("id", "vector", "other").toArrow()
    candidate_batches = []
    find_candidates = search._survivors

    def record_candidates(*args):
        candidate_batches.append(find_candidates(*args))
        return candidate_batches[-1]

    monkeypatch.setattr(search, "_survivors", record_candidates)
    search._search_block_pair(rows.slice(0, 50), rows, 5, "squared_distance")
    assert sum(len(queries) for queries, _ in candidate_batches) < 0.05 * 50 * 4_000


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e200, 1e200],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_same_rows(top_k(vectors, vectors, 5), expected)
    assert (
        top_k(vectors.limit(0), vectors, 5).isEmpty()
        and top_k(vectors, vectors.limit(0), 5).isEmpty()
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**29
    vectors = {
        1: np.array([large_value, 1]),
        2: np.array([large_value, 2]),
        3: np.array([large_value, 3]),
    }
    actual = top_k(table(spark, vectors), table(spark, vectors), 1)
    assert_same_rows(actual, brute_force_top_k(vectors, vectors, 1, "inner_product"))
