import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pointframe.llm import jobs
from pointframe.llm.arrays import scan
from pointframe.llm.language import (
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import assert_same_rows, read_input_rows
from tests.llm.corpus import SYLLABLES, collect_by_id, make_docs, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 80, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    return train_language_model(
        create_local_dataframe(
            spark, [*rows, (None, "aa"), ("ka", None)], "text string, lang string"
        )
    )


def test_scan_is_exact_when_state_depends_on_all_previous_inputs():
    numbers = np.arange(1_000)
    assert (scan(np.add, np.zeros((), int), numbers) == numbers.cumsum()).all()


def test_viterbi_finds_minimum_cost_path_for_each_text():
    rng = np.random.default_rng(7)
    costs = rng.integers(0, 8, (3, 600)).astype(np.int32)
    is_continuation = np.arange(600) % 6 > 0
    labels = viterbi_decode(costs, is_continuation, 5)

    def path_cost(path, start):
        return costs[path, np.arange(start, start + 6)].sum() + 5 * sum(
            a != b for a, b in pairwise(path)
        )

    for start in range(0, 600, 6):
        assert path_cost(labels[start : start + 6], start) == min(
            path_cost(p, start) for p in product(range(3), repeat=6)
        )


def test_splits_multilingual_text_into_language_spans(spark, model):
    rng = random.Random(1)
    first = generate_text(rng, 30_000)
    second = generate_text(rng, 20, "bb")
    third = generate_text(rng, 10)
    texts = [
        f"🙂 {first}. {second}! {third}",
        f"{third} schürein {third}",
        f"{third} да {third}",
    ]
    results = collect_by_id(identify_languages(make_docs(spark, texts), model))
    spans = [
        [(texts[i][span.start : span.end], span.lang) for span in results[i].lang_spans]
        for i in range(3)
    ]
    assert spans[0] == [(first, "aa"), (second, "bb"), (third, "aa")]
    assert spans[1] == [(texts[1], "aa")]
    assert spans[2] == [(third, "aa"), ("да", "cc"), (third, "aa")]
    assert (
        results[1].lang_score == pytest.approx(1)
        and results[2].lang_pred == "aa"
        and 0.9 < results[2].lang_score < 1
    )


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    rows = [
        (None, "x"),
        ("", "x"),
        ("12 + 3 ́", None),
        ("漢字", "x"),
        ("ДАНИ", "x"),
        ("ДАНИ", "x"),
    ]
    docs = create_local_dataframe(
        spark, rows, "text string, lang_pred string"
    ).withColumn("verdict", lit(1))
    expected = [
        (None, "und", 0.0),
        ("", "und", 0.0),
        (rows[2][0], "und", 0.0),
        ("漢字", "aa", 0.0),
    ]
    actual = identify_languages(docs, model).select("text", "lang_pred", "lang_score")
    assert_same_rows(actual, expected + [("ДАНИ", "cc", 1.0)] * 2)
    assert_same_rows(filter_by_language_score(docs, model), [("ДАНИ", "x", 1)] * 2)


def test_empty_model_predicts_undetermined_and_keeps_text_with_words(spark):
    docs = create_local_dataframe(spark, [("kati", None)], "text string, lang string")
    model = train_language_model(docs)
    assert_same_rows(identify_languages(docs, model), [("kati", None, "und", 0.0, [])])
    assert_same_rows(filter_by_language_score(docs, model), [("kati", None)])


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    results = collect_by_id(jobs.document_languages(spark, data_dir))
    docs = read_input_rows(data_dir, "documents")
    is_correct = [
        results[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if results[doc["doc_id"]].held_out
    ]
    assert (
        len(results) == len(docs)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.99
    )
    assert all(0 <= row.score <= 1 for row in results.values())
