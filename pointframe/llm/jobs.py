"""Jobs that run the corpus operators with production settings on a directory of input tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Most jobs report sizes and checksums instead of the texts and tokens that their operator returns.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from pointframe.functions.values import finite
from pointframe.jobs.inputs import resolve_output_folder, read_input
from pointframe.llm.boilerplate import remove_boilerplate
from pointframe.llm.decontamination import flag_contaminated
from pointframe.llm.frames import to_utf8_bytes
from pointframe.llm.jaccard import near_duplicate_groups
from pointframe.llm.language import identify_languages, train_language_model
from pointframe.llm.packing import pack_pieces
from pointframe.llm.repeats import remove_repeats
from pointframe.llm.search import top_k
from pointframe.llm.sharding import shuffle_into_shards
from pointframe.llm.tokens import tokenize_into_pieces
from pointframe.llm.toxicity import score_toxicity, train_toxicity_model
from pointframe.llm.warc import archive_pages, list_archived_pages
from pointframe.plans.joins import lookup_join

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each ``vec_id`` divisible by ``query_every``.

    Embeddings are quantized in steps of 1/256.
    """
    quantized = transform(
        "embedding", lambda component: floor(256 * finite(component.cast("double")))
    )
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files in ``output``, then read the files back and list the archived pages."""
    output_dir = resolve_output_folder(spark, output)
    archive_pages(read_input(spark, data_dir, "pages"), output_dir)
    return list_archived_pages(spark, output_dir)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score every document."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0, 5).alias("held_out")
    )
    labels = (
        read_input(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    model = train_toxicity_model(
        lookup_join(docs.filter(~col("held_out")), labels, "doc_id", "inner")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        "held_out",
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        to_json("toxic_spans").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return near_duplicate_groups(read_input(spark, data_dir, "documents"))


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards of equal row counts, and report each document's shard, slot and checksum."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, n_shards, seed).select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a passage from the benchmark."""
    return flag_contaminated(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, using a model trained with one of four folds held out."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        col("lang_score").alias("score"),
        to_json("lang_spans").alias("spans"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove repeated passages, and report each document's bytes removed and a checksum of its remaining text."""
    return remove_repeats(read_input(spark, data_dir, "documents"), min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from every document."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, host="source")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_input(spark, data_dir, "documents"))


def packing_plan(
    docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, and report each piece's placement with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT_ID, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
