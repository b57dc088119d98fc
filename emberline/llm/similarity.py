"""Cluster similar texts from their MinHash bands, using only DataFrame operations.

The clusters match those from verifying all pairs in every bucket, without ever generating all of those pairs:

1. Verify each bucket member against the bucket's leader. This resolves a group of near duplicates of any size
   with one comparison per member.
2. The only edges that can still matter involve a bucket's *outliers*: members outside its largest cluster,
   counted in the ``strangers`` column.
3. Replace buckets with many outliers, such as those caused by a shared passage, with buckets keyed by rare shingles.
   Two similar sets must share one of their rarest elements (the prefix filter), so no edge is lost.
4. Compare the remaining outliers with the other clusters in their buckets. Exact bounds on the overlap
   prune most of these pairs before any text is fetched.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.reuse import evaluate_once
from emberline.llm.components import connected_components, linked_nodes, with_root
from emberline.llm.joins import (
    with_bloom_filter_flag,
    lookup_join,
    possibly_among,
    salted_join,
)
from emberline.llm.staging import save

CROWDED_STRANGERS = 256
SLICE_MEMBERS = 2048
OUTLINE_WORDS = 16

_PARITY_WORDS = [f"parity_{word}" for word in range(OUTLINE_WORDS)]
# Floating-point tolerance, so that a similarity exactly at the threshold passes regardless of rounding.
_SLACK = 1e-9


@dataclass(frozen=True)
class JaccardCriterion:
    """Jaccard similarity of at least ``threshold`` on ``shingles``, which maps a text to distinct integers."""

    shingles: Callable[[Column], Column]
    threshold: float
    outline: Callable[[Column], Column] | None = None
    """Optional fast path from a text to its sketch: the set size and ``OUTLINE_WORDS`` words of parity bits."""
    with_repeats: Callable[[Column], Column] | None = None
    """Optional fast path from a text to its shingles, which may include duplicates."""

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold lies above 0 and at most at 1.")

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        return (size + other_size) * (self.threshold / (1 + self.threshold)) - _SLACK


def generate_node_id(copies: Column) -> Column:
    """Generate an id per distinct text, stable once saved. Frequent texts get lower ids and become bucket leaders."""
    return F.monotonically_increasing_id() - F.shiftleft(F.floor(F.log2(copies)), 56)


def cluster_similar_texts(
    signatures: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    criterion: JaccardCriterion,
) -> DataFrame:
    """Cluster distinct texts by verified similarity edges, in the output format of :func:`connected_components`.

    ``signatures`` is a materialised table of ``node`` and its ``buckets``. ``fetch_texts`` returns ``node`` and
    ``text`` for at least the nodes in its input DataFrame.
    """
    members = signatures.select("node", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    leaders = save(leaders.filter(F.col("members") > 1))
    leader_pairs = _filter_non_leaders(
        lookup_join(save(possibly_among(members, leaders, "bucket")), leaders, "bucket")
    )
    texts = save(fetch_texts(save(linked_nodes(leader_pairs).distinct())))
    clusters = connected_components(_verify_pairs(leader_pairs, texts, criterion))

    unresolved = _find_multi_cluster_buckets(
        leader_pairs.filter(F.col("members") > 2).drop("members"), clusters
    )
    is_hot_bucket = F.col("strangers") > CROWDED_STRANGERS
    if not unresolved.filter(is_hot_bucket).isEmpty():
        rebucketed = _rare_shingle_buckets(
            unresolved.filter(is_hot_bucket), texts, criterion
        )
        clusters = _merge_components(
            clusters, _verify_pairs(rebucketed, texts, criterion)
        )
        non_hot = unresolved.filter(~is_hot_bucket).select("bucket", "node")
        unresolved = _find_multi_cluster_buckets(
            non_hot.unionByName(rebucketed.drop("other"), allowMissingColumns=True),
            clusters,
        )
    if unresolved.isEmpty():
        return clusters
    candidates = _cross_cluster_candidates(
        unresolved,
        _build_bitmap_sketches(_filter_member_texts(texts, unresolved), criterion),
        criterion,
    )
    return _merge_components(clusters, _verify_pairs(candidates, texts, criterion))


def _filter_non_leaders(members: DataFrame) -> DataFrame:
    return save(members.filter(F.col("node") != F.col("other")))


def _with_shingles(
    pairs: DataFrame, texts: DataFrame, shingle_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add the shingles for both sides of the materialised ``node, other`` pairs, as ``own`` and ``others``."""
    joined = pairs
    for join_key, text_col in (("node", "text"), ("other", "other_text")):
        joined = salted_join(
            joined,
            possibly_among(texts.toDF(join_key, text_col), pairs, join_key),
            join_key,
            uses=pairs,
        )
    return joined.withColumns(
        {"own": shingle_fn(F.col("text")), "others": shingle_fn(F.col("other_text"))}
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    """Return the ``node, other`` pairs whose texts meet the similarity threshold."""
    left, right = F.col("own"), F.col("others")
    distinct_pairs = save(pairs.select("node", "other").distinct())
    shingled = _with_shingles(
        distinct_pairs, texts, criterion.with_repeats or criterion.shingles
    )
    if criterion.with_repeats:
        shingled = _count_shingle_overlap(shingled)
        is_similar = F.col("shared") >= criterion.needed_overlap(
            F.col("size"), F.col("other_size")
        )
    else:
        is_similar = F.size(F.array_intersect(left, right)) >= criterion.needed_overlap(
            F.size(left), F.size(right)
        )
    return (
        shingled.select("node", "other", evaluate_once(is_similar).alias("similar"))
        .filter("similar")
        .drop("similar")
    )


def _count_shingle_overlap(pairs: DataFrame) -> DataFrame:
    """Count distinct shingles in ``own``, ``others`` and their intersection as ``size``, ``other_size``, ``shared``.

    Sorting is cheaper than building sets. The concatenation contains each array's duplicates, plus one more for
    every shared shingle. A pair with no duplicates at all has no overlap and produces no row.
    """
    left, right = F.col("own"), F.col("others")
    sorted_pairs = pairs.select(
        "node",
        "other",
        F.sort_array(left).alias("own"),
        F.sort_array(right).alias("others"),
    )
    parts = F.posexplode(
        F.array(left, right, F.sort_array(F.concat(left, right)))
    ).alias("part", "listed")
    shingle_arrays = sorted_pairs.select(
        "node",
        "other",
        F.size(left).alias("length"),
        F.size(right).alias("other_length"),
        parts,
    )
    duplicates = _explode_shingles(shingle_arrays).filter("repeat")
    left_dups, right_dups, combined_dups = (
        F.count_if(F.col("part") == part) for part in range(3)
    )
    return duplicates.groupBy("node", "other", "length", "other_length").agg(
        (F.col("length") - left_dups).alias("size"),
        (F.col("other_length") - right_dups).alias("other_size"),
        (combined_dups - left_dups - right_dups).alias("shared"),
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode the sorted array ``listed`` into ``shingle`` rows. ``repeat`` flags those equal to their predecessor."""
    shingles = df.select("*", F.posexplode_outer("listed").alias("position", "shingle"))
    return shingles.withColumn(
        "repeat",
        (F.col("shingle") == F.get("listed", F.col("position") - 1)).eqNullSafe(True),
    )


def _merge_components(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    edges = save(edges)
    return (
        clusters
        if edges.isEmpty()
        else connected_components(clusters.unionByName(edges))
    )


def _find_multi_cluster_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with their ``root`` and the bucket's ``main`` cluster and counts."""
    clustered = save(with_root(members, clusters))
    cluster_sizes = clustered.groupBy("bucket", "root").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max_by("root", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("strangers"),
        F.ceil(F.sum("count") / SLICE_MEMBERS).alias("slices"),
    )
    return save(
        lookup_join(
            clustered, save(bucket_stats.filter(F.col("strangers") > 0)), "bucket"
        )
    )


def _filter_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    return possibly_among(texts, members, "node").join(
        members.select("node").distinct(), "node", "semi"
    )


def _prefix_filter_shingles(
    hot_members: DataFrame, texts: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    """Return, as ``bucket``, the shared shingles rare enough to be a set's first match with a similar set.

    ``reach`` is the set's suffix length, starting at this shingle. Leader shingles and very frequent ones rank last,
    ordered by hash, so hot keys are never joined. A set shares most shingles with its leader, and only the lowest
    of those hashes can be in its prefix, so the rest are never exploded into rows.
    """
    leader_pairs = save(hot_members.groupBy("node").agg(F.min("other").alias("other")))
    size, suffix_length, node_shingles, leader_shingles = map(
        F.col, ("size", "reach", "own", "others")
    )
    prefix_length = (F.size(node_shingles) * (1 - criterion.threshold) + _SLACK).cast(
        "int"
    ) + 1
    shared_prefix = F.slice(
        F.sort_array(F.array_intersect(node_shingles, leader_shingles)),
        1,
        prefix_length,
    )
    candidates = F.concat(
        F.array_except(node_shingles, leader_shingles), shared_prefix
    ).alias("listed")
    sets = save(
        _with_shingles(leader_pairs, texts, criterion.shingles).select(
            "node", F.size(node_shingles).alias("size"), candidates
        )
    )
    shingles = sets.withColumn("unlisted", size - F.size("listed")).withColumn(
        "shingle", F.explode("listed")
    )

    shared_counts = save(shingles.groupBy("shingle").count().filter(F.col("count") > 1))
    leader_texts = _filter_member_texts(
        texts, leader_pairs.select(F.col("other").alias("node"))
    )
    all_leader_shingles = leader_texts.select(
        F.explode(criterion.shingles(F.col("text"))).alias("shingle")
    )
    common = save(
        all_leader_shingles.union(
            shared_counts.filter(F.col("count") > CROWDED_STRANGERS).select("shingle")
        )
    )
    flagged = with_bloom_filter_flag(
        shingles.drop("listed"), common, "shingle", "common"
    )
    rare = flagged.filter(~F.col("common")).join(shared_counts, "shingle")
    reverse_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(*map(F.desc, ("common", "count", "shingle")))
    )
    ranked = rare.unionByName(
        flagged.filter("common"), allowMissingColumns=True
    ).select(
        "node",
        "size",
        F.col("shingle").alias("bucket"),
        (F.col("unlisted") + reverse_rank).alias("reach"),
    )
    return save(ranked.filter(suffix_length >= size * criterion.threshold - _SLACK))


def _rare_shingle_buckets(
    hot_members: DataFrame, texts: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    """Rebucket by shingle so that similar sets collide on their rarest shared one, and return the non-leaders.

    ``reach`` is an upper bound on the overlap of sets whose first match is this shingle. The smaller set of a pair
    needs enough ``reach`` to match a set of its own size; the smallest such set is the bucket's leader.
    """
    members = _prefix_filter_shingles(hot_members, texts, criterion)
    size = F.col("size")
    suffix_length = F.col("reach")
    eligible = members.filter(suffix_length >= criterion.needed_overlap(size, size))
    leaders = save(
        eligible.groupBy("bucket").agg(
            F.min(F.struct("size", -suffix_length, "node")).alias("leader")
        )
    )
    candidates = lookup_join(members, leaders, "bucket").filter(
        suffix_length >= criterion.needed_overlap(size, F.col("leader.size"))
    )
    return _filter_non_leaders(
        candidates.select(
            "bucket", "node", "reach", F.col("leader.node").alias("other")
        )
    )


def _build_bitmap_sketches(texts: DataFrame, criterion: JaccardCriterion) -> DataFrame:
    """Compute each set's ``size`` and a parity bitmap in which every element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    if criterion.outline:
        sketches = texts.select(
            "node", criterion.outline(F.col("text")).alias("outline")
        )
        fields = (
            F.col("outline")[index].alias(name)
            for index, name in enumerate(["size", *_PARITY_WORDS])
        )
        return save(sketches.select("node", *fields))
    sorted_shingles = F.sort_array(
        (criterion.with_repeats or criterion.shingles)(F.col("text"))
    )
    shingles = _explode_shingles(
        texts.select("node", evaluate_once(sorted_shingles).alias("listed"))
    ).filter(~F.col("repeat"))
    shingle = F.col("shingle")
    word_index = F.shiftright(shingle, 6).bitwiseAND(len(_PARITY_WORDS) - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), shingle.bitwiseAND(63).cast("int")
    )
    bit_flips = shingles.select("node", word_index.alias("word"), bit_mask.alias("bit"))
    parity_aggs = [
        F.bit_xor(F.when(F.col("word") == index, F.col("bit")).otherwise(0)).alias(name)
        for index, name in enumerate(_PARITY_WORDS)
    ]
    return save(
        bit_flips.groupBy("node").agg(F.count("bit").alias("size"), *parity_aggs)
    )


def _cross_cluster_candidates(
    unresolved: DataFrame, sketches: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    """Pair outliers with members of other clusters, pruning by overlap bounds. Large buckets are salted."""
    members = lookup_join(unresolved, sketches, "node")
    members = members.withColumn(
        "reach",
        F.coalesce("reach", "size") if "reach" in members.columns else F.col("size"),
    )
    salted = members.withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    outliers = members.filter(F.col("root") != F.col("main")).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("node", "root", "size", "reach", *_PARITY_WORDS)
        ),
    )
    min_overlap = criterion.needed_overlap(F.col("size"), F.col("other_size"))
    hamming_distance = reduce(
        add,
        (
            F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
            for name in _PARITY_WORDS
        ),
    )
    is_candidate = (
        ((F.col("root") == F.col("main")) | (F.col("root") < F.col("other_root")))
        & (F.least("reach", "other_reach") >= min_overlap)
        & (F.col("size") + F.col("other_size") - hamming_distance >= 2 * min_overlap)
    )
    pairs = salted.join(outliers, ["bucket", "slice"]).filter(is_candidate)
    return pairs.select(
        F.greatest("node", "other_node").alias("node"),
        F.least("node", "other_node").alias("other"),
    )
