import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from pointframe.llm import jobs, toxicity
from pointframe.llm.crf import forward_backward
from pointframe.llm.toxicity import score_toxicity, train_toxicity_model
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import read_input_rows
from tests.llm.corpus import (
    collect_by_id,
    replace_random_words,
    make_docs,
    generate_text,
)

# Synthetic insults used as test data.
INSULTS = ["grumblefoot", "snarkwit", "blorfing dunderpate"]
EXAMPLES_SCHEMA = "text string, toxic int, spans array<struct<start: int, end: int>>"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    rows = [(None, 1, None), ("kati", None, None), ("", 0, [])]
    for insult in INSULTS * 20:
        prefix = generate_text(rng, rng.randint(1, 80)) + " "
        rows.append(
            (
                f"{prefix}{insult} {generate_text(rng, 40)}",
                1,
                [(len(prefix), len(prefix + insult))],
            )
        )
        rows += [(generate_text(rng, 100), 0, None) for _ in range(3)]
    return create_local_dataframe(spark, rows, EXAMPLES_SCHEMA)


def test_forward_backward_marginals_match_brute_force():
    log_odds = np.random.default_rng(3).normal(0, 2, 700)
    is_continuation = np.arange(700) % 7 > 0
    cohesion = 1.5
    node_marginals, edge_marginals = forward_backward(
        log_odds, is_continuation, cohesion
    )
    paths = np.array(list(product([0, 1], repeat=7)))
    edge_features = np.pad(paths[:, 1:] * paths[:, :-1], [(0, 0), (1, 0)])
    weights = np.exp(
        log_odds.reshape(-1, 7) @ paths.T + cohesion * edge_features.sum(axis=1)
    )
    weights /= weights.sum(axis=1, keepdims=True)
    assert np.allclose(node_marginals, (weights @ paths).ravel()) and np.allclose(
        edge_marginals, (weights @ edge_features).ravel()
    )


def test_model_trained_on_spans_predicts_full_phrase_offsets(spark, examples):
    rng = random.Random(4)
    model = train_toxicity_model(examples, spans_col="spans")
    texts = [
        f"🙂 {generate_text(rng, 30_000)} Blorfing, dunderpate! {generate_text(rng, 9)} snarkwit",
        generate_text(rng, 30_000),
    ]
    results = collect_by_id(score_toxicity(make_docs(spark, texts), model))
    assert [texts[0][span.start : span.end] for span in results[0].toxic_spans] == [
        "Blorfing, dunderpate",
        "snarkwit",
    ]
    assert (
        results[0].toxicity > 0.9 > 0.1 > results[1].toxicity
        and not results[1].toxic_spans
    )
    assert model.tagger.cohesion > 0


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(
    spark, examples
):
    rng = random.Random(5)
    benign_text = generate_text(rng, 200, "bb")
    near_duplicates = create_local_dataframe(
        spark,
        [
            (f"snarkwit {replace_random_words(rng, benign_text, 2)}", 1, None)
            for _ in range(30)
        ],
        EXAMPLES_SCHEMA,
    )
    model = train_toxicity_model(examples.union(near_duplicates))
    results = collect_by_id(
        score_toxicity(make_docs(spark, [benign_text, "a grumblefoot"]), model)
    )
    assert results[0].toxicity < 0.5 <= results[1].toxicity


def test_training_sample_respects_byte_limit(examples):
    labelled = examples.dropna(subset=["text", "toxic"]).withColumn(
        "toxic", col("toxic") == 1
    )
    sample = toxicity._sample_within_byte_limit(labelled, 30_000)
    assert (
        20_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 30_000
    )
    assert set(sample["toxic"].to_pylist()) == {True, False}


@pytest.mark.parametrize("known", ["true", "toxic = 0", "false"])
def test_texts_without_words_are_non_toxic_regardless_of_training_data(
    spark, examples, known
):
    docs = create_local_dataframe(
        spark,
        [(None, "x"), ("", None), ("?!", "x"), ("?!", "x")],
        "text string, toxicity string",
    )
    scored = score_toxicity(
        docs, train_toxicity_model(examples.filter(known))
    ).collect()
    assert len(scored) == 4 and all(
        0 <= row.toxicity < 0.5 and row.toxic_spans == [] for row in scored
    )


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    results = collect_by_id(jobs.document_toxicity(spark, data_dir))
    labels = [
        row
        for row in read_input_rows(data_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    for toxic, min_recall in ((1, 0.8), (0, 0.97)):
        assert (
            np.mean(
                [
                    results[row["doc_id"]].predicted == toxic
                    for row in labels
                    if row["toxic"] == toxic
                ]
            )
            >= min_recall
        )
