"""Detect benchmark passages in training documents using spaced seeds.

A mask such as ``110010111`` hashes the tokens at its 1 positions and skips those at its 0 positions,
so a seed tolerates substitutions that break every n-gram of the same weight. Document seeds are
joined to benchmark seeds, and each hit is then verified token by token along its alignment.
The masks are validated to be lossless (Burkhardt and Kärkkäinen, "Better filtering with
gapped q-grams", 2003), so the result matches an exhaustive search of all alignments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pointframe.functions.values import quoted
from pointframe.llm.frames import select_id_and_text, checkpoint_and_clean_shuffle
from pointframe.plans.execution import evaluate_once
from pointframe.plans.joins import broadcast_if_small, fits_broadcast, lookup_join

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BLOOM_WORDS, _BLOOM_BITS_PER_SEED = 1 << 21, 4


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` aligned tokens have at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than every mask
    are not specific enough and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1110111", "110010111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise ValueError("substitutions must be fewer than the window's tokens")
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        placements = [
            {start + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {mismatch_positions}"
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per alignment where a document overlaps an item of ``benchmark`` (``item_id``, ``text``).

    Tokens are lowercased runs of letters and digits. The output columns are ``doc_id``, ``item_id``,
    ``doc_start`` and ``item_start`` (zero-based token offsets of the first matching window),
    ``n_tokens`` (span length through the last matching window) and ``n_substituted`` (mismatches
    in that span).

    Null texts, empty texts and empty tables on either side produce no overlaps. Duplicate rows are
    ignored. Rows with a shared or null id are searched separately and reported under that id.
    """
    texts = select_id_and_text(docs, id_col, text_col).select(
        _row_key("doc_id").alias("doc"), "text"
    )
    items = benchmark.select(
        _row_key("item_id").alias("item"), _tokenize("text").alias("tokens")
    )
    items = checkpoint_and_clean_shuffle(
        items.dropDuplicates(["item"]), "benchmark-items"
    )
    item_seeds = _generate_seeds(
        items.withColumn("item_size", size("tokens")), ["item", "item_size"], rule
    )
    item_seeds = checkpoint_and_clean_shuffle(
        item_seeds.withColumnRenamed("start", "item_start"), "benchmark-seeds"
    )

    doc_seeds = _generate_seeds(
        evaluate_once(texts, tokens=_tokenize("text")), ["doc"], rule
    )
    if not fits_broadcast(item_seeds):
        doc_seeds = _bloom_filter_seeds(doc_seeds, item_seeds)
    seed_hits = lookup_join(doc_seeds, item_seeds, "seed", "inner")
    alignment = struct(
        "item", "item_size", (col("start") - col("item_start")).alias("shift")
    )
    alignments = checkpoint_and_clean_shuffle(
        seed_hits.groupBy("doc").agg(collect_set(alignment).alias("alignments")),
        "alignments",
    )
    passages = checkpoint_and_clean_shuffle(
        _extract_candidate_passages(texts.join(broadcast_if_small(alignments), "doc")),
        "aligned-passages",
    )
    return _verify_passages(
        lookup_join(passages, items, "item", "inner"), rule
    ).distinct()


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (overlapping items) and the best match for each row.

    The best match is the ``item_id`` with the most ``matched_tokens``, with ties broken by smallest id.
    Clean documents get null and 0, respectively. Rows with a shared or null id get the same result.
    """
    matched_tokens = col("n_tokens") - col("n_substituted")
    overlap_stats = (
        find_overlaps(docs, benchmark, rule, id_col, text_col)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            min_by("item_id", struct(-matched_tokens, "item_id")).alias("item_id"),
            F.max(matched_tokens).alias("matched_tokens"),
        )
    )
    doc_ids = select_id_and_text(docs, id_col, text_col).select("doc_id")
    return doc_ids.join(
        overlap_stats, col("doc_id").eqNullSafe(col("found_in")), "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    contaminated_ids = checkpoint_and_clean_shuffle(
        find_overlaps(docs, benchmark, rule, id_col, text_col)
        .select("doc_id")
        .distinct(),
        "contaminated",
    )
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs[quoted(id_col)].eqNullSafe(contaminated_ids["doc_id"]),
        "anti",
    )


def _row_key(id_col: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64("text").alias("content"))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_TOKEN_PATTERN), 0)


def _generate_seeds(
    df: DataFrame, key_cols: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Generate a ``seed`` hash for each mask at every ``start`` offset where it fits within ``tokens``."""
    start = col("start")
    n_tokens = size("tokens")
    min_mask_length = min(map(len, rule.masks))

    def hash_seed(mask: str) -> Column:
        seed_tokens = (
            get("tokens", start + offset) for offset in _hashed_offsets(mask)
        )
        return when(
            start + len(mask) <= n_tokens, xxhash64(lit(int(mask, 2)), *seed_tokens)
        )

    starts = when(
        n_tokens >= min_mask_length, sequence(lit(0), n_tokens - min_mask_length)
    )
    return (
        df.select(*key_cols, "tokens", explode(starts).alias("start"))
        .select(
            *key_cols,
            "start",
            explode(array(*map(hash_seed, rule.masks))).alias("seed"),
        )
        .filter(isnotnull("seed"))
    )


def _bloom_filter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Apply a fixed-size Bloom filter to drop nearly all non-matching document seeds before the shuffle."""
    word_index = pmod(
        shiftright("seed", 6 * _BLOOM_BITS_PER_SEED), lit(_BLOOM_WORDS)
    ).alias("word")
    bit_positions = (
        f"int(shiftright(seed, {6 * n}) & 63)" for n in range(_BLOOM_BITS_PER_SEED)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = item_seeds.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    probed_seeds = doc_seeds.select("*", word_index).join(
        broadcast(bloom_filter), "word"
    )
    return checkpoint_and_clean_shuffle(
        probed_seeds.filter(bitmask.bitwiseAND(col("bits")) == bitmask).select(
            doc_seeds.columns
        ),
        "possible-hits",
    )


def _extract_candidate_passages(candidate_docs: DataFrame) -> DataFrame:
    """Extract the tokens aligned with each item to avoid shuffling whole documents downstream."""
    aligned = evaluate_once(candidate_docs, tokens=_tokenize("text")).select(
        "doc", "tokens", inline("alignments")
    )
    doc_start = greatest("shift", lit(0))
    item_start = doc_start - col("shift")
    passage = F.slice("tokens", doc_start + 1, col("item_size") - item_start)
    return aligned.select(
        "doc",
        "item",
        doc_start.alias("doc_start"),
        item_start.alias("item_start"),
        passage.alias("passage"),
    )


def _verify_passages(passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each ``passage`` with its item's ``tokens`` and return the span covering all matching windows."""

    def count_mismatches(start: Column, length: Column) -> Column:
        return size(array_remove(F.slice("same", start + 1, length), True))

    item_tokens = F.slice("tokens", col("item_start") + 1, size("passage"))
    compared = evaluate_once(
        passages,
        same=zip_with("passage", item_tokens, lambda left, right: left == right),
    )
    window_size = least(size("tokens"), lit(rule.window))
    max_mismatches = when(window_size == rule.window, rule.substitutions).otherwise(0)
    starts = when(
        size("same") >= window_size, sequence(lit(0), size("same") - window_size)
    )
    with_windows = evaluate_once(
        compared,
        windows=F.filter(
            starts, lambda start: count_mismatches(start, window_size) <= max_mismatches
        ),
    )

    span_start = array_min("windows")
    span_length = array_max("windows") + window_size - span_start
    return with_windows.filter(size("windows") > 0).select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        (col("doc_start") + span_start).alias("doc_start"),
        (col("item_start") + span_start).alias("item_start"),
        span_length.alias("n_tokens"),
        count_mismatches(span_start, span_length).alias("n_substituted"),
    )
