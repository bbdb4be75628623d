import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from pointframe.llm import jaccard, jobs, shingles
from pointframe.llm.components import connected_components
from pointframe.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import assert_same_rows, read_input_rows, sorted_rows
from tests.llm.corpus import replace_random_words, make_docs, generate_text


def shingle_set(text, n_words=5):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, 1))
        if words
    )


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            yield left, right, overlap


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def expected_groups(texts, threshold_pct=75, n_words=5):
    shingle_sets = {
        doc_id: shingle_set(text, n_words) for doc_id, text in texts.items()
    }
    roots = find_connected_components(
        shingle_sets, list(brute_force_similar_pairs(shingle_sets, threshold_pct))
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters around the threshold, a chain of edits, templated texts and edge cases."""
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\ttwo\r\n",
        "Éa",
        "éa",
        "a b",
        "a b",
        "x " * 900,
    ]
    for cluster_size in (2, 3, 8, 90):
        base_text = generate_text(rng, 120)
        texts += [
            replace_random_words(rng, base_text, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    edited_text = generate_text(rng, 100)
    template = generate_text(rng, 80)
    for _ in range(40):
        texts.append(edited_text := replace_random_words(rng, edited_text, 2))
        texts.append(f"{template} {generate_text(rng, rng.randint(8, 30))}")
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[: len(long_text) // 2],
        "x x x x x",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "n_words"), [(75, 5), (90, 2)])
def test_groups_match_brute_force(spark, texts, percent, n_words):
    groups = near_duplicate_groups(make_docs(spark, texts), percent, n_words)
    assert sorted_rows(groups) == expected_groups(
        dict(enumerate(texts)), percent, n_words
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = dict(enumerate(map(shingle_set, texts)))
    first_id_by_set = {
        doc_shingles: doc_id for doc_id, doc_shingles in reversed(shingle_sets.items())
    }
    pairs, members = similar_pairs(make_docs(spark, texts))
    representatives = {
        doc_id: doc_shingles for doc_shingles, doc_id in first_id_by_set.items()
    }
    assert sorted_rows(pairs, "left_id", "right_id", "overlap") == sorted(
        brute_force_similar_pairs(representatives, 75)
    )
    assert sorted_rows(members, "doc_id", "representative") == [
        (i, first_id_by_set[s] if s else i) for i, s in shingle_sets.items()
    ]


def test_similarity_threshold_is_inclusive(spark):
    docs = make_docs(spark, ["a b c", "a b c d", "k l m n o", "k l m n p"])
    assert sorted_rows(near_duplicate_groups(docs, 75, 1)) == [
        (0, 3, 0),
        (1, 4, 0),
        (2, 5, 2),
        (3, 5, 3),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_links = jaccard._links
    base_text = generate_text(rng, 150)

    def links_spy(candidates, index):
        candidate_counts.append(candidates.count())
        return original_links(candidates, index)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    groups = near_duplicate_groups(
        make_docs(spark, [replace_random_words(rng, base_text, 1) for _ in range(1500)])
    )
    assert sorted_rows(groups.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(candidate_counts) < 10 * 1500


def test_hash_range_reducer_bounds_buffering_of_hot_shingle_across_batches(monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_PER_RANGE", 20)
    monkeypatch.setattr(shingles, "_HOT_IN_CORPUS", 30)
    ones, input_ids = np.ones(1, np.uint64), []

    def generate_batches():
        for doc_id in range(500):
            input_ids.append(doc_id)
            yield shingles._pack_postings(
                "plain", 7 * ones, np.array([doc_id]), ones, 1
            )

    output_rows = []
    for batch in shingles._reduce_hash_range(generate_batches()):
        output_rows += batch.to_pylist()
        assert len(input_ids) - len(output_rows) <= 41
    assert sorted(tuple(row.values()) for row in output_rows) == [
        (doc_id, 7, 1) for doc_id in input_ids
    ]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (3, "a b", 1),
        (3, "a b", 1),
        (5, "A b", 2),
        (7, None, 3),
        (8, None, None),
        (None, "c", 4),
        (9, "d", 5),
    ]
    docs = create_local_dataframe(
        spark, [*rows, (9, "e", 6)], "doc_id bigint, text string, component_id int"
    )
    deduplicated = drop_near_duplicates(
        docs.withColumn("row", create_map(lit("k"), "component_id"))
    )
    assert deduplicated.columns == ["doc_id", "text", "component_id", "row"]
    assert_same_rows(
        deduplicated.drop("row"),
        [(3, "a b", 1), (7, None, 3), (8, None, None), (9, "e", 6)],
    )


def test_connected_components_on_long_path_and_star_graph(spark):
    rng = random.Random(2)
    path = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_500)),
        (7_000, 7_000),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components = connected_components(
        create_local_dataframe(
            spark, [*edges, *edges[:9], (None, 3)], "a bigint, b bigint"
        )
    )
    assert sorted_rows(components) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_near_duplicate_job_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(data_dir, "documents")
    }
    assert sorted_rows(
        jobs.near_duplicate_documents(spark, data_dir)
    ) == expected_groups(texts)
