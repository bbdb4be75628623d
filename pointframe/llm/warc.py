"""Read and write WARC files, and archive web pages with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    spark_partition_id,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from pointframe.filesystem import HadoopFolder
from pointframe.functions.values import ColumnOrName
from pointframe.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
    to_utf8_bytes,
)
from pointframe.llm.warc_source import WarcDataSource
from pointframe.plans.joins import lookup_join

_PAGE_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
    header_columns: Sequence[str] = (),
    partition_bytes: int | None = None,
    report_damage: bool = False,
) -> DataFrame:
    """Read the records of a WARC file, or of all ``.warc`` and ``.warc.gz`` files under a directory.

    The main headers and any ``header_columns`` become columns (``Page-ID`` as ``page_id``); the rest
    go in the ``headers`` map. HTTP messages are split into ``http_head`` and ``payload``. With
    ``payloads=False``, both are null and only headers are decoded. Predicates on header columns in
    ``where`` are pushed down. A directory without archives produces no rows.

    A corrupt file raises an error that names the file. With ``report_damage``, reading resumes at the
    next record instead, and the skipped bytes become one row with ``record_type`` ``damaged``, their
    ``file``, ``offset`` and ``content_length``, and the reason in ``headers['error']``. ``where``
    also applies to these rows. Only gzipped files have checksums that detect payload corruption.

    Downstream filters are deliberately not pushed down. Spark keeps one set of pushed filters per
    load, so two different filters on the same DataFrame would each get the other's rows.
    """
    _register_data_source(spark)
    max_partition_bytes = (
        partition_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    options = {
        "payloads": payloads,
        "header_columns": ",".join(header_columns),
        "partition_bytes": max_partition_bytes,
    }
    records_df = (
        spark.read.format("warc")
        .options(report_damage=report_damage, **options)
        .load(HadoopFolder(spark, path).uri)
    )
    return (records_df if where is None else records_df.filter(where)).filter(
        spark_partition_id() >= 0
    )


def write_warc(
    records: DataFrame,
    path: str,
    gzip: bool = True,
    header_columns: Sequence[str] = (),
    **size_options: int,
) -> None:
    """Write rows with the ``read_warc`` schema to a new or empty directory.

    Missing columns are treated as null, and null payloads as empty. Files roll over after
    ``file_bytes`` (1 GiB) and can be read in parallel splits of ``cut_bytes`` (4 MiB).
    """
    _register_data_source(records.sparkSession)
    output_dir = HadoopFolder(records.sparkSession, path)
    if output_dir.names("*.warc{,.gz}"):
        raise FileExistsError(f"{path} already holds archives")
    options = {"gzip": gzip, "header_columns": ",".join(header_columns), **size_options}
    records.write.format("warc").options(**options).mode("append").save(output_dir.uri)


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, **options: int
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``), passing ``options`` to ``write_warc``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a ``response`` and the others as ``revisit`` records that refer to it. Null html
    becomes an empty payload, and a null URL omits its header. Rows with a null id are dropped, and
    rows that share an id keep only the greatest html. Empty input produces an empty directory.
    """
    page_id = col("page_id").cast("bigint")
    payload = to_utf8_bytes("html").alias("payload")
    captures_df = deduplicate_by_id(
        pages.select(page_id, payload, col("url").cast("string")), "page_id"
    )
    # Archives use SHA-1 digests, but SHA-1 collisions can be crafted, so match on a second hash too.
    captures_df = captures_df.withColumns(
        {"digest": payload_digest("payload"), "check": xxhash64("payload")}
    )
    payload_groups = captures_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest", "check"
    )
    duplicates_df = (
        payload_groups.agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    captures_df = lookup_join(
        captures_df,
        checkpoint_and_clean_shuffle(duplicates_df, "shared-payloads"),
        ["digest", "check"],
    )

    is_revisit = coalesce(col("original") != col("page_id"), lit(False))
    http_head_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records_df = captures_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(path, "page_id").alias("record_id"),
        lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id(path, "original")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        col("page_id").cast("string"),
        when(is_revisit, create_map(lit("WARC-Profile"), lit(_REVISIT_PROFILE))).alias(
            "headers"
        ),
        concat(lit(http_head_prefix), length("payload").cast("string")).alias(
            "http_head"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records_df, path, header_columns=[_PAGE_HEADER], **options)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """List the pages from ``archive_pages``: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``.

    Size and digest are recomputed from the stored payloads. A revisit takes both from the response
    it refers to, and has that response's page id in ``refers_to``.
    """
    page_id = col("page_id").cast("bigint")
    response_metadata_df = read_warc(
        spark, path, "record_type = 'response'", header_columns=[_PAGE_HEADER]
    ).select(
        "record_id",
        page_id,
        length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
        "record_type",
    )
    responses_df = checkpoint_and_clean_shuffle(response_metadata_df, "responses")
    revisit_headers_df = read_warc(
        spark,
        path,
        "record_type = 'revisit'",
        payloads=False,
        header_columns=[_PAGE_HEADER],
    )
    revisits_df = checkpoint_and_clean_shuffle(
        revisit_headers_df.select(
            col("refers_to").alias("record_id"), page_id, "record_type"
        ),
        "revisits",
    )
    resolved_df = lookup_join(
        revisits_df,
        responses_df.withColumnRenamed("page_id", "refers_to").drop("record_type"),
        "record_id",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the SHA-1 digest of a binary column in uppercase Base32, converted 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
        return translate(concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)

    return transform(array(sha1(payload)), hex_to_base32)[0]


def _record_id(archive_path: str, page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", lit(archive_path), col(page_id_col).cast("string")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
