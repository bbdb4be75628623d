"""Line deduplication by per-site frequency: a line that appears on many pages of a host is boilerplate.

Lines are shuffled as hashes and counted with partial aggregation, so no single task has to collect
all rows for a host or a line. Page text is shuffled at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from pointframe.functions.values import ColumnOrName, quoted
from pointframe.llm.frames import checkpoint_and_clean_shuffle, passthrough_struct
from pointframe.plans.joins import lookup_join

_TRIM_CHARS = " \t\r"


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def remove_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages.

    A line must also appear on at least ``min_pages`` pages; otherwise small hosts would lose all
    their text. Lines are split on line feeds and compared after trimming spaces, tabs and carriage
    returns. Each line is counted once per page, and blank lines are always kept.

    Returns every row with its text cleaned, and adds or replaces ``n_lines`` and ``n_dropped``.
    Null and empty texts are unchanged; both have zero lines but count as pages, as does each
    duplicate row. Pages with a null host are treated as one site. A page that contains only
    boilerplate ends up with empty text, and empty input produces empty output.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must be between 0 and 1")
    site = (col(quoted(host)) if isinstance(host, str) else host).cast("string")
    text = col(quoted(text_col)).cast("string")
    keyed_pages = pages.select(
        passthrough_struct(pages, ("n_lines", "n_dropped")),
        xxhash64(site, isnull(site)).alias("site"),
        _page_fingerprint(site, text).alias("page"),
    )
    text = col("row")[text_col].cast("string")
    lines = (
        keyed_pages.select(
            "site", "page", posexplode(split(text, "\n")).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(_TRIM_CHARS)))
        .filter(col("line") != "")
        .withColumn("line", xxhash64("line"))
    )
    boilerplate = checkpoint_and_clean_shuffle(
        _find_frequent_lines(
            keyed_pages.select("site", text.alias("text")), max_ratio, min_pages
        ),
        "boilerplate",
    )
    matched_lines = lookup_join(lines, boilerplate, ["site", "line"], "semi")
    dropped_positions = checkpoint_and_clean_shuffle(
        matched_lines.groupBy("page").agg(collect_set("position").alias("dropped")),
        "dropped-lines",
    )

    joined = lookup_join(keyed_pages, dropped_positions, "page").withColumn(
        "lines", split(text, "\n")
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    rebuilt_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    cleaned_text = when(isnull("dropped"), text).otherwise(rebuilt_text)
    return joined.select(
        col("row").withField(quoted(text_col), cleaned_text).alias("row"),
        when(text != "", size("lines")).otherwise(0).alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes of all boilerplate lines."""
    line_hashes = transform(
        split("text", "\n"), lambda line: xxhash64(btrim(line, lit(_TRIM_CHARS)))
    )
    line_counts = (
        pages.select("site", explode(array_distinct(line_hashes)).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    repeated_lines = checkpoint_and_clean_shuffle(
        line_counts.filter(col("count") >= min_pages), "repeated-lines"
    )
    site_totals = checkpoint_and_clean_shuffle(
        pages.groupBy("site").agg(count("*").alias("n_pages")), "site-sizes"
    )
    with_totals = lookup_join(repeated_lines, site_totals, "site", "inner")
    return with_totals.filter(col("count") / col("n_pages") > max_ratio).select(
        "site", "line"
    )


def _page_fingerprint(site: Column, text: Column) -> Column:
    """Return a 128-bit hash of site and text. Duplicate pages can share it because they drop the same lines."""
    hashes = (
        xxhash64(lit(salt), site, isnull(site), text).alias(salt)
        for salt in ("high", "low")
    )
    return struct(*hashes)
