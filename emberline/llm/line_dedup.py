"""Corpus-wide removal of duplicate and near-duplicate lines, using only DataFrame operations.

Exact duplicates are aggregated first. Distinct lines get MinHash signatures over their character shingles, and
LSH banding generates candidate pairs. Pairs are verified by exact Jaccard similarity and clustered with
union-find. One line per cluster is retained.
"""

import random
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.reuse import evaluate_once
from emberline.llm.components import linked_nodes, with_root
from emberline.llm.corpus import (
    WHITESPACE,
    document_key,
    deduplicate_by_key,
    flatten_row_struct,
    text_or_empty,
)
from emberline.llm.joins import with_bloom_filter_flag, possibly_among
from emberline.llm.similarity import (
    JaccardCriterion,
    generate_node_id,
    cluster_similar_texts,
)
from emberline.llm.staging import save, workspace
from emberline.session import get_shuffle_parallelism

SHINGLE_CHARACTERS = 8
SIMILARITY = 0.8
# With 10 bands of 4 rows, a pair becomes a candidate with probability 0.995 at similarity 0.8, and 0.99998 at 0.9.
BANDS = 10
BAND_ROWS = 4

# Spark aggregates fastest when a task has fewer than 65,536 groups.
_GROUPS_PER_TASK = 50_000
_CHARACTER_BYTES = 4
# At this value, about 4% of long lines have one of their 40 minima above the prefilter threshold.
# This affects performance only, never the result.
_EXPECTED_SHINGLES_PER_BIN = 7
_NO_LIMIT = 2**63 - 1


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    shingle_characters: int = SHINGLE_CHARACTERS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Deduplicate similar lines, keeping each cluster's first occurrence in the document with the smallest id.

    Replaces ``text`` and adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and trimmed for
    comparison. Lines shorter than a shingle match only exact duplicates. Blank lines are preserved and not
    counted, so null and empty texts are returned unchanged. Rows with the same id and text are deduplicated.
    Different texts with the same id are ordered by hash. Empty input returns no rows. Output columns overwrite
    existing columns of the same name.
    """
    hash_shingles = partial(_shingle_hashes, length=shingle_characters)
    criterion = JaccardCriterion(
        partial(character_shingles, length=shingle_characters),
        threshold,
        with_repeats=hash_shingles,
    )
    with workspace(docs.sparkSession) as save_result:
        lines = save(_distinct_lines(docs), bulky=True)
        line_buckets = _compute_lsh_buckets(lines, shingle_characters, bands, band_rows)
        clusters = cluster_similar_texts(
            line_buckets,
            partial(possibly_among, lines.select("node", "text"), key="node"),
            criterion,
        )
        retained_by_doc = save_result(
            _group_lines_by_document(
                _first_occurrences(lines.select("node", "place"), clusters)
            )
        )

    text, lines, retained_indices = (
        F.col("row.text"),
        F.col("lines"),
        F.coalesce("stay", F.array().cast("array<int>")),
    )
    joined = deduplicate_by_key(docs, document_key()).join(
        retained_by_doc, "key", "left"
    )
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
    )
    split_docs = joined.withColumn(
        "lines", F.split(F.coalesce(text, F.lit("")), "\n")
    ).withColumn("blanks", blank_indices)
    output_lines = F.transform(
        F.sort_array(F.concat(retained_indices, "blanks")), lambda index: lines[index]
    )
    n_lines = (F.size(lines) - F.size("blanks")).cast("long")
    return flatten_row_struct(
        split_docs,
        text=F.when(text.isNotNull(), F.array_join(output_lines, "\n")),
        n_lines=n_lines,
        n_removed=n_lines - F.size(retained_indices),
    )


def character_shingles(text: Column, length: int) -> Column:
    """Return the distinct 64-bit hashes of all shingles of ``length`` code points. Shorter text is hashed whole."""
    return F.array_distinct(_shingle_hashes(text, length))


def _shingle_hashes(text: Column, length: int) -> Column:
    def hash_shingles(utf32_text: Column) -> Column:
        return F.transform(
            _shingle_starts(utf32_text, length),
            lambda start: _shingle_hash(utf32_text, start, length),
        )

    # The outer single-element transform binds the encoded text, avoiding re-encoding it for each shingle.
    return F.transform(F.array(_encode_fixed_width(text)), hash_shingles)[0]


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's ``node`` id, trimmed ``text`` and first position (``place``)."""
    keyed_docs = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    lines = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    occurrences = lines.select(
        _trim_line(F.col("text")).alias("text"), F.struct("key", "line").alias("place")
    )
    # Put the hash first in the grouping key so that sorting rarely has to compare the text.
    grouped = occurrences.filter(F.col("text") != "").groupBy(
        F.xxhash64("text"), "text"
    )
    line_counts = grouped.agg(
        F.min("place").alias("place"), F.count("*").alias("copies")
    )
    return line_counts.select(
        generate_node_id(F.col("copies")).alias("node"), "text", "place"
    )


def _first_occurrences(positions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's first position (``place``). Most lines are singletons and skip the aggregation."""
    flagged = with_bloom_filter_flag(
        positions, linked_nodes(clusters), "node", "linked"
    )
    first_positions = (
        with_root(save(flagged.filter("linked")), clusters)
        .groupBy("root")
        .agg(F.min("place").alias("place"))
    )
    return first_positions.select("place").unionByName(
        flagged.filter(~F.col("linked")).select("place")
    )


def _group_lines_by_document(positions: DataFrame) -> DataFrame:
    """Group ``positions`` by document ``key`` and collect their line indices into ``stay``."""
    # Repartition first: a document's lines are spread across all tasks, so map-side aggregation would
    # only build lists of about one element.
    lines = positions.select("place.key.content", "place.*").repartition(
        "content", "key"
    )
    return (
        lines.groupBy("content", "key")
        .agg(F.collect_list("line").alias("stay"))
        .drop("content")
    )


def _compute_lsh_buckets(
    lines: DataFrame, length: int, bands: int, band_rows: int
) -> DataFrame:
    """Compute and stage each line's LSH ``buckets``, using all shingles where the prefiltered ones are insufficient."""
    compute_buckets = partial(
        _band_buckets, length=length, bands=bands, band_rows=band_rows
    )
    first_pass = save(
        compute_buckets(lines, sieve=True), bulky=True, compression="none"
    )
    unresolved_nodes = save(first_pass.filter(~F.col("settled")).select("node"))
    fallback_lines = save(
        possibly_among(lines.select("node", "text"), unresolved_nodes, "node").join(
            unresolved_nodes, "node", "semi"
        )
    )
    return (
        first_pass.filter("settled")
        .unionByName(save(compute_buckets(fallback_lines, sieve=False)))
        .drop("settled")
    )


def _band_buckets(
    lines: DataFrame, length: int, bands: int, band_rows: int, sieve: bool
) -> DataFrame:
    """Compute each line's LSH ``buckets``, one per band; null where a very short line has no shingle in a band.

    Shingles are hashed into two sets of ``band_rows`` bins. A band consists of the per-bin minima of one set
    under one permutation, so each shingle updates ``bands / 2`` minima instead of ``bands * band_rows``.

    ``sieve`` enables a prefilter that skips shingles whose hash exceeds the line's threshold under every
    permutation. If all minima in all bins are within the threshold, the skipped shingles cannot affect the
    result, and the line is marked ``settled``.
    """
    n_bins = 2 * band_rows
    seeds = range((bands + 1) // 2)
    bin_bits = (n_bins - 1).bit_length()
    n_partitions = max(
        get_shuffle_parallelism(lines.sparkSession),
        lines.count() * n_bins // _GROUPS_PER_TASK,
    )
    utf32_text, start, shingle_hash, bin_index, threshold = map(
        F.col, ("wide", "start", "hashed", "bin", "limit")
    )
    with_partition_id = lines.select(
        "node", "text", F.pmod(F.hash("node"), F.lit(n_partitions)).alias("share")
    )
    encoded = with_partition_id.repartitionById(n_partitions, "share").withColumn(
        "wide", _encode_fixed_width(F.col("text"))
    )
    with_threshold = encoded.withColumn(
        "limit",
        _prefilter_threshold(utf32_text, length, n_bins) if sieve else F.lit(_NO_LIMIT),
    )
    # Consecutive group ids avoid hash table collisions. They are task-local, so they can safely differ on retry.
    with_group_id = with_threshold.withColumn(
        "first_group", F.shiftleft(F.monotonically_increasing_id(), bin_bits)
    )
    shingle_offsets = with_group_id.withColumn(
        "start", F.explode(_shingle_starts(utf32_text, length))
    )
    shingles = shingle_offsets.withColumn(
        "hashed", evaluate_once(_shingle_hash(utf32_text, start, length))
    )
    # Always keep the first shingle so that every line has at least one row.
    prefiltered = shingles.filter(
        reduce(or_, (_permute_hash(shingle_hash, seed) <= threshold for seed in seeds))
        | (start == 1)
    )
    group_id = (
        F.col("first_group")
        .bitwiseOR(shingle_hash.bitwiseAND(0xFFF) % n_bins)
        .alias("group")
    )
    min_hash_aggs = (
        F.min(_permute_hash(shingle_hash, seed)).alias(f"least_{seed}")
        for seed in seeds
    )
    bin_minima = prefiltered.groupBy("share", group_id).agg(
        F.min("node").alias("node"), F.min(threshold).alias("limit"), *min_hash_aggs
    )

    def hash_band(band: int) -> Column:
        return F.bit_xor(
            F.when(
                bin_index % 2 == band % 2,
                F.xxhash64(F.lit(band), bin_index, f"least_{band // 2}"),
            )
        )

    within_threshold = reduce(
        and_, (F.col(f"least_{seed}") <= threshold for seed in seeds)
    )
    is_resolved = (
        (F.count_if(within_threshold) == n_bins) | (F.min(threshold) == _NO_LIMIT)
    ).alias("settled")
    by_line = bin_minima.withColumn(
        "bin", (F.col("group") % 2**bin_bits).cast("int")
    ).groupBy("share", "node")
    return by_line.agg(
        F.array(*map(hash_band, range(bands))).alias("buckets"), is_resolved
    ).drop("share")


def _prefilter_threshold(utf32_text: Column, length: int, n_bins: int) -> Column:
    """Return the hash threshold that keeps ``_EXPECTED_SHINGLES_PER_BIN`` shingles per bin on average.

    Short lines have too few shingles to filter and get ``_NO_LIMIT``.
    """
    n_shingles = F.octet_length(utf32_text) / _CHARACTER_BYTES - length + 1
    n_expected = _EXPECTED_SHINGLES_PER_BIN * n_bins
    return F.when(
        n_shingles > 4 * n_expected,
        ((n_expected / n_shingles - 0.5) * 2.0**64).cast("long"),
    ).otherwise(_NO_LIMIT)


def _permute_hash(shingle_hash: Column, seed: int) -> Column:
    """Reorder hashes by a different bit range per seed. Shifting avoids the overflow check of a multiplication."""
    return F.shiftleft(shingle_hash, 9 * seed % 41).bitwiseXOR(
        random.Random(seed).getrandbits(63)
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, since trimming a character set indexes the whole line."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in WHITESPACE)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)


def _is_blank(line: Column) -> Column:
    """Check whether a line is blank. Whitespace sorts before "!", so most lines short-circuit on that comparison."""
    return (line < "!") & (F.btrim(line, F.lit(WHITESPACE)) == "")


def _encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per character). Slicing UTF-8 by character rescans from the start."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def _shingle_starts(utf32_text: Column, length: int) -> Column:
    last_start = F.greatest(
        F.octet_length(utf32_text) - _CHARACTER_BYTES * length + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_start, F.lit(_CHARACTER_BYTES))


def _shingle_hash(utf32_text: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.substring(utf32_text, start, _CHARACTER_BYTES * length))
