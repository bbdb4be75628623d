"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory of input tables. Every stage except
the last returns the same columns as its input. Extra columns are passed through regardless of
their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from pointframe.jobs.inputs import read_input
from pointframe.llm.boilerplate import remove_boilerplate
from pointframe.llm.decontamination import drop_contaminated
from pointframe.llm.frames import checkpoint_and_clean_shuffle
from pointframe.llm.jaccard import drop_near_duplicates
from pointframe.llm.jobs import packing_plan
from pointframe.llm.language import filter_by_language_score, train_language_model


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labeled documents and drop documents that match no known language.

    This drops null texts, texts without letters and texts with no dominant language. A null
    ``lang`` alone does not exclude a document, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, recompute ``n_chars`` and drop boilerplate-only documents.

    Null and empty texts are left unchanged. Duplicate rows count as separate pages, and documents
    without a source are grouped as a single site.
    """
    cleaned = remove_boilerplate(
        docs.select(struct("*").alias("document"), "doc_id", "source", "text"), "source"
    )
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    has_content = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    return (
        cleaned.filter(has_content)
        .select(document.alias("document"))
        .select("document.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the one with the smallest ID in each group.

    Texts without words are never treated as duplicates. Only one row is kept per ID, and rows
    with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, and all rows with the same ID. Null texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a packed sequence. See ``tokenize_into_pieces`` for edge cases."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs
