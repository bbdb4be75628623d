"""End-to-end tests for the jobs and the pipeline, using sample tables and empty tables."""

import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pointframe.llm import frames, jobs, sql
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import (
    assert_matches_sql,
    read_input_rows,
    get_physical_plan,
    sorted_rows,
    sorted_values,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    replace_random_words,
    generate_text,
)

NATIVE_SPARK_JOBS = [
    jobs.shard_documents,
    jobs.benchmark_contamination,
    jobs.strip_boilerplate,
]
ALL_JOBS = [
    *NATIVE_SPARK_JOBS,
    jobs.nearest_embeddings,
    jobs.archive_round_trip,
    jobs.document_toxicity,
    jobs.repeated_passages,
    corpus_pipeline.run,
]


def name_of(job):
    return job.__name__


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{table}.parquet").empty_table(),
            directory / f"{table}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("job", ALL_JOBS, ids=name_of)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, data_dir), data_dir, sql.NEAREST_EMBEDDINGS_SQL
    )


def test_strip_boilerplate_matches_reference_sql(spark, data_dir):
    stripped = jobs.strip_boilerplate(spark, data_dir)
    assert_matches_sql(stripped, data_dir, sql.REMOVE_BOILERPLATE_SQL)
    assert not stripped.where("n_dropped > 0").isEmpty()


def test_shards_list_every_document_with_checksum(spark, data_dir):
    docs = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(data_dir, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in docs.items()
    )
    assert (
        sorted_rows(
            jobs.shard_documents(spark, data_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )


@pytest.mark.parametrize("job", NATIVE_SPARK_JOBS, ids=name_of)
def test_native_jobs_do_not_run_python_on_executors(spark, data_dir, monkeypatch, job):
    plans = []
    original_materialize = frames.materialize

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    plans.append(get_physical_plan(job(spark, data_dir)))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


def test_each_pipeline_stage_removes_expected_documents(spark, data_dir):
    rng = random.Random(9)
    clean_texts = [generate_text(rng, 120) for _ in range(10)]
    benchmark_text = read_input_rows(data_dir, "benchmark")[0]["text"]
    texts = dict(enumerate(f"kati menu\n{text}" for text in clean_texts))
    texts |= {
        20: None,
        21: "",
        22: "404 ...",
        30: "kati menu",
        40: clean_texts[1],
        41: replace_random_words(rng, clean_texts[2], 1),
    }
    texts[50] = f"{generate_text(rng, 500)} {benchmark_text}"
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    colliding_columns = dict.fromkeys(
        ["row", "lang_pred", "n_dropped", "document", "component_id", "length"],
        lit("mine"),
    )
    docs = create_local_dataframe(
        spark, [*rows, rows[3]], DOCUMENTS_SCHEMA
    ).withColumns(colliding_columns)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [{20, 21, 22}, {30}, {40, 41}, {50}], strict=True
    ):
        filtered_docs = frames.checkpoint_and_clean_shuffle(
            stage(spark, docs, data_dir), name
        )
        assert filtered_docs.dtypes == docs.dtypes
        assert (
            set(sorted_values(docs, "doc_id"))
            - set(sorted_values(filtered_docs, "doc_id"))
            == removed_ids
        )
        docs = filtered_docs
    assert [
        (row.text, row.n_chars, row.row)
        for _, row in sorted(collect_by_id(docs).items())
    ] == [(text, len(text), "mine") for text in clean_texts]
    assert set(sorted_values(pack(spark, docs, data_dir), "doc_id")) == set(range(10))
