import random
from collections import defaultdict
from itertools import combinations, product

import pytest
import regex

from pointframe.llm import jobs
from pointframe.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import assert_same_rows, read_input_rows, sorted_rows, sorted_values
from tests.llm.corpus import replace_random_words, make_docs, generate_text


def tokens(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_overlaps(doc, item, window=13, substitutions=2):
    """Check whether a document overlaps a benchmark item by testing every alignment with a shared token."""
    if len(item) < window:
        window, substitutions = len(item), 0
    token_positions = defaultdict(list)
    matches_by_offset = defaultdict(set)
    for item_pos, token in enumerate(item):
        token_positions[token].append(item_pos)
    for doc_pos, token in enumerate(doc):
        for item_pos in token_positions.get(token, ()):
            matches_by_offset[doc_pos - item_pos].add(item_pos)
    return window >= 7 and any(
        len(matches.intersection(range(start, start + window)))
        >= window - substitutions
        for offset, matches in matches_by_offset.items()
        if len(matches) >= window - substitutions
        for start in range(
            max(0, -offset), min(len(item), len(doc) - offset) - window + 1
        )
    )


def make_benchmark(spark, items):
    return make_docs(spark, items).toDF("item_id", "text")


def test_overlap_allows_any_two_substitutions_but_not_three(spark):
    words = [f"w{i}" for i in range(13)]
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in edits
    ]
    overlaps = find_overlaps(
        make_docs(spark, texts), make_benchmark(spark, [" ".join(words)])
    )
    assert sorted_rows(overlaps) == [(doc_id, 0, 0, 0, 13, 2) for doc_id in range(78)]


@pytest.mark.usefixtures("either_join")
def test_overlaps_match_brute_force(spark):
    rng = random.Random(6)
    items = [generate_text(rng, size, "bb") for size in (3, 7, 12, 13, 20, 60)]
    texts = [f"{generate_text(rng, 30_000)} {items[-1].upper().replace(' ', ',\n')}"]
    for item in items * 20:
        excerpt = " ".join(item.split()[rng.randint(0, 1) : rng.randint(10, 40)])
        texts.append(
            f"{generate_text(rng, rng.randint(0, 2))} {replace_random_words(rng, excerpt, rng.randint(0, len(excerpt.split()) // 4))}"
        )
    items += [None, "", items[-1]]
    pairs = product(enumerate(map(tokens, texts)), enumerate(map(tokens, items)))
    expected = [
        (doc_id, item_id)
        for (doc_id, doc), (item_id, item) in pairs
        if brute_force_overlaps(doc, item)
    ]
    overlaps = find_overlaps(make_docs(spark, texts), make_benchmark(spark, items))
    assert 30 < len(expected) and sorted_rows(overlaps, "doc_id", "item_id") == expected
    assert sorted_rows(overlaps.filter("doc_id = 0 and item_id = 5")) == [
        (0, 5, 30_000, 0, 60, 0)
    ]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=["11111111"])
    assert OverlapRule(window=8, substitutions=0, masks=["11111111"])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = "one two three four five six seven eight"
    rows = [
        (1, item, "a"),
        (1, item, "a"),
        (None, item, "b"),
        (2, None, "c"),
        (3, "", None),
        (3, "", None),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, item_id string"
    )
    benchmark = make_benchmark(spark, [item])
    expected = (
        [(1, True, 1, 0, 8)] * 2
        + [(None, True, 1, 0, 8), (2, False, 0, None, 0)]
        + [(3, False, 0, None, 0)] * 2
    )
    assert_same_rows(flag_contaminated(docs, benchmark), expected)
    assert_same_rows(drop_contaminated(docs, benchmark), rows[3:])
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), rows)


def test_contamination_job_matches_brute_force(spark, data_dir):
    items = [tokens(row["text"]) for row in read_input_rows(data_dir, "benchmark")]
    docs = {
        row["doc_id"]: tokens(row["text"])
        for row in read_input_rows(data_dir, "documents")
    }
    expected = sorted(
        doc_id
        for doc_id, doc in docs.items()
        if any(brute_force_overlaps(doc, item) for item in items)
    )
    flagged = jobs.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert expected and sorted_values(flagged, "doc_id") == expected
