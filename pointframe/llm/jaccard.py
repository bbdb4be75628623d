"""An exact n-gram Jaccard self-join by vertical partitioning.

All shared shingles are sorted globally by ascending frequency, and that order is partitioned into
*fragments*. Each document is thus split into disjoint *segments*, one per fragment. The overlap of a
pair is computed per fragment and then summed (Rong et al., "Fast and scalable distributed
set similarity joins for big data analytics", 2017).

Only pairs that pass the prefix and position filters are verified; these filters produce no false
negatives. Documents with identical sets are deduplicated to one representative before the join.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pointframe.functions.values import quoted, truncating_div
from pointframe.llm.components import connected_components
from pointframe.llm.frames import (
    find_exact_duplicates,
    select_id_and_text,
    limit_arrow_batch_size,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
    passthrough_struct,
    drop_exact_duplicates,
)
from pointframe.llm.shingles import shared_tokens, summarize_shingles
from pointframe.plans.joins import broadcast_if_small, lookup_join

# Each frequency band is split into 2 ** _FRAGMENT_BITS fragments.
_FRAGMENT_BITS = 1
_MEMBERS_PER_BLOCK = 256
# Token tables grow to over ten times their stored size as broadcast hash tables.
_BROADCAST_BYTES = 1 << 20
# Leader comparison rounds stop once at most this many pairs per bucket member are unresolved.
_PAIRS_PER_MEMBER_THRESHOLD = 16


class SimilarPairs(NamedTuple):
    """All similar pairs of distinct shingle sets, and the documents that map to each set."""

    pairs: DataFrame
    members: DataFrame


class _PrefixIndex(NamedTuple):
    """Inverted index whose ``buckets`` map each token to the documents that have it in their prefix."""

    members: DataFrame
    segments: DataFrame
    buckets: DataFrame
    percent: int


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in
    its component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    A text of fewer than ``n_words`` words is one shingle. A null or blank text has no shingles and
    never matches. Rows with a null id are dropped, duplicate ids are resolved by keeping the greatest
    text, and empty input returns no rows.

    Large clusters avoid an all-pairs comparison. Their members are first compared with a leader,
    and pairs that are already connected are skipped, since they cannot change a component.
    """
    index = _build_index(docs, percent, n_words, id_col, text_col)
    components = None
    unresolved = index.buckets
    prev_n_pairs = None
    for attempt in count():
        components = _merge_components(
            components, _links(_leader_pairs(unresolved, attempt, percent), index)
        )
        unresolved = _find_unresolved_members(unresolved, components, percent)
        n_members, n_pairs = unresolved.agg(
            F.count("*"), coalesce(F.sum("n_outside"), lit(0))
        ).first()
        if n_pairs <= _PAIRS_PER_MEMBER_THRESHOLD * n_members or (
            prev_n_pairs and 2 * n_pairs > prev_n_pairs
        ):
            break
        prev_n_pairs = n_pairs
    if n_pairs:
        components = _merge_components(
            components, _links(_remaining_pairs(unresolved, percent), index)
        )
    labelled = lookup_join(
        index.members, components.toDF("representative", "root"), "representative"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("root", "representative").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame,
    percent: int = 75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return all similar pairs, using the same matching rules as ``near_duplicate_groups``.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the smallest id
    with an identical set. ``pairs`` lists matching representatives (``left_id`` < ``right_id``) with
    their ``overlap`` and ``jaccard``. Unlike the groups, it grows quadratically with cluster size.
    """
    index = _build_index(docs, percent, n_words, id_col, text_col)
    candidates = _remaining_pairs(
        _find_unresolved_members(index.buckets, None, percent), percent
    )
    return SimilarPairs(_links(candidates, index), index.members)


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping the row with the smallest id in each group unchanged."""
    doc_id = col(quoted(id_col)).alias("doc_id")
    text = col(quoted(text_col)).alias("text")
    rows = deduplicate_by_id(
        docs.select(doc_id, text, passthrough_struct(docs)), "doc_id"
    )
    duplicate_ids = (
        near_duplicate_groups(rows, percent, n_words)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return rows.join(
        broadcast_if_small(
            checkpoint_and_clean_shuffle(duplicate_ids, "near-duplicates")
        ),
        "doc_id",
        "anti",
    ).select("row.*")


def _build_index(
    docs: DataFrame, percent: int, n_words: int, id_col: str, text_col: str
) -> _PrefixIndex:
    if not 0 < percent <= 100 or n_words < 1:
        raise ValueError("percent must be from 1 to 100, and n_words positive")
    limit_arrow_batch_size(docs.sparkSession)
    texts = deduplicate_by_id(select_id_and_text(docs, id_col, text_col), "doc_id")
    summaries = checkpoint_and_clean_shuffle(
        summarize_shingles(texts, n_words), "shingle-sets"
    )
    duplicates = find_exact_duplicates(summaries)
    members = summaries.join(broadcast_if_small(duplicates), "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("original", "doc_id").alias("representative"),
    )

    n_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    tokens = shared_tokens(
        drop_exact_duplicates(texts, duplicates), n_words, n_shingles
    ).join(summaries.drop("digest"), "doc_id")
    tokens = tokens.withColumn(
        "n_shared", F.sum("weight").over(Window.partitionBy("doc_id"))
    )
    eligible_tokens = tokens.filter(
        100 * col("n_shared") >= percent * col("size")
    ).drop("n_shared")
    ordered = checkpoint_and_clean_shuffle(
        _with_global_token_order(
            checkpoint_and_clean_shuffle(eligible_tokens, "shared-tokens")
        ),
        "ordered-tokens",
    )

    weights = map_from_entries(collect_list(struct("token", "weight"))).alias("weights")
    segments = checkpoint_and_clean_shuffle(
        ordered.groupBy("doc_id", "fragment").agg(weights), "segments"
    )
    prefixes = ordered.filter(100 * col("rest") >= percent * col("size"))
    return _PrefixIndex(
        members, segments, prefixes.select("token", "doc_id", "size", "rest"), percent
    )


def _with_global_token_order(tokens: DataFrame) -> DataFrame:
    """Add each token's ``fragment`` and ``rest``, the document's shingle count from this token onward.

    Tokens are ordered by frequency band and then by value. A fragment is a range within one band.
    """
    band = floor(4 * log2("count"))
    fragment = shiftleft(band, _FRAGMENT_BITS) + shiftright(
        "token", 64 - _FRAGMENT_BITS
    )
    fragments = (
        tokens.groupBy("token")
        .count()
        .filter("count > 1")
        .select("token", fragment.alias("fragment"))
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        desc("fragment"), desc("token")
    )
    with_fragments = lookup_join(
        tokens,
        checkpoint_and_clean_shuffle(fragments, "fragments"),
        "token",
        "inner",
        _BROADCAST_BYTES,
    )
    return with_fragments.withColumn("rest", F.sum("weight").over(suffix_window))


def _links(candidates: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Sum each candidate pair's overlap across fragments, and keep the pairs that meet the threshold."""
    left, right = (
        index.segments.toDF(f"{side}_id", "fragment", side)
        for side in ("left", "right")
    )
    by_fragment = lookup_join(
        checkpoint_and_clean_shuffle(candidates, "candidates"),
        left,
        "left_id",
        "inner",
        _BROADCAST_BYTES,
    )
    segment_pairs = lookup_join(
        by_fragment, right, ["right_id", "fragment"], "inner", _BROADCAST_BYTES
    )
    shared_weights = map_zip_with(
        "left",
        "right",
        lambda _, left_weight, right_weight: when(
            left_weight == right_weight, left_weight
        ).otherwise(0),
    )
    partial_overlap = aggregate(
        map_values(shared_weights),
        lit(0).cast("bigint"),
        lambda acc, weight: acc + weight,
    )
    overlaps = segment_pairs.groupBy("left_id", "right_id", "sizes").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    union_size = col("sizes") - col("overlap")
    return overlaps.filter(100 * col("overlap") >= index.percent * union_size).select(
        "left_id", "right_id", "overlap", (col("overlap") / union_size).alias("jaccard")
    )


def _merge_components(components: DataFrame | None, pairs: DataFrame) -> DataFrame:
    edges = pairs.select("left_id", "right_id")
    return connected_components(
        edges if components is None else edges.union(components)
    )


def _can_meet_threshold(
    max_overlap: Column, combined_size: Column, percent: int
) -> Column:
    """Check whether two sets sharing at most ``max_overlap`` shingles can meet the threshold."""
    return (100 + percent) * max_overlap >= percent * combined_size


def _member_struct() -> Column:
    return struct("doc_id", "size", "rest")


def _can_be_smaller_set(percent: int) -> Column:
    """Return a predicate that holds for the smaller set of every match, in its first shared token's bucket."""
    return _can_meet_threshold(col("rest"), 2 * col("size"), percent)


def _filter_candidate_pairs(candidates: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (member, ``partner``) pairs that pass the position filter at their bucket's token."""
    combined_size = col("size") + col("partner.size")
    id_cols = ("doc_id", "partner.doc_id")
    return (
        candidates.filter(
            _can_meet_threshold(least("rest", "partner.rest"), combined_size, percent)
        )
        .select(
            least(*id_cols).alias("left_id"),
            greatest(*id_cols).alias("right_id"),
            combined_size.alias("sizes"),
        )
        .filter("left_id != right_id")
        .distinct()
    )


def _leader_pairs(buckets: DataFrame, attempt: int, percent: int) -> DataFrame:
    """Pair every member with its bucket's leader.

    The first attempt picks the most typical member (highest ``rest / size``); later ones pick by hash.
    """
    priority = (
        xxhash64("doc_id", lit(attempt)) if attempt else col("rest") / col("size")
    )
    leader = max_by(_member_struct(), struct(priority, bitwise_not("doc_id"))).alias(
        "partner"
    )
    leaders = buckets.filter(_can_be_smaller_set(percent)).groupBy("token").agg(leader)
    return _filter_candidate_pairs(
        lookup_join(
            buckets, checkpoint_and_clean_shuffle(leaders, "leaders"), "token", "inner"
        ),
        percent,
    )


def _find_unresolved_members(
    buckets: DataFrame, components: DataFrame | None, percent: int
) -> DataFrame:
    """Return the members that could still match within a bucket spanning multiple components.

    Adds each member's ``component``, plus its bucket's ``largest`` component, the number of members
    outside that component, and the number of blocks to split the bucket into.
    """
    members = buckets.select(
        "token", "doc_id", "size", "rest", col("doc_id").alias("component")
    )
    if components is not None:
        members = lookup_join(members, components.toDF("doc_id", "root"), "doc_id")
        members = members.withColumn("component", coalesce("root", "doc_id")).drop(
            "root"
        )
    component_stats = members.groupBy("token", "component").agg(
        F.count("*").alias("n"),
        F.min(when(_can_be_smaller_set(percent), col("size"))).alias("smallest"),
    )
    bucket_stats = component_stats.groupBy("token").agg(
        max_by("component", struct("n", "component")).alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        (truncating_div(F.sum("n"), _MEMBERS_PER_BLOCK) + 1).alias("n_blocks"),
        F.min("smallest").alias("smallest"),
    )
    joined = lookup_join(
        members,
        checkpoint_and_clean_shuffle(
            bucket_stats.filter("n_outside > 0"), "mixed-buckets"
        ),
        "token",
        "inner",
    )
    return checkpoint_and_clean_shuffle(
        joined.filter(
            _can_meet_threshold(col("rest"), col("size") + col("smallest"), percent)
        ),
        "undecided",
    )


def _remaining_pairs(unresolved: DataFrame, percent: int) -> DataFrame:
    """Generate each bucket's cross-component candidate pairs with a join salted by block.

    Only members outside the largest component are replicated to every block.
    """
    salted = unresolved.withColumn("block", pmod(xxhash64("doc_id"), "n_blocks"))
    replicated = unresolved.filter("component != largest").select(
        "token",
        _member_struct().alias("partner"),
        col("component").alias("partner_component"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("block"),
    )
    is_canonical_pair = (col("component") == col("largest")) | (
        col("component") < col("partner_component")
    )
    return _filter_candidate_pairs(
        salted.join(replicated, ["token", "block"]).filter(is_canonical_pair), percent
    )
