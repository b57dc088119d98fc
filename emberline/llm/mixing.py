"""Sampling from possibly overlapping sources to match target mixture weights.

Word counts are aggregated by membership *pattern*: the set of sources a document belongs to. A min-cost flow
over these totals determines how many words each pattern contributes to each source. Each pattern's documents
are then shuffled with a seed and repeated cyclically, and each source is assigned a contiguous range of that
sequence.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.corpus import (
    document_key,
    deduplicate_by_key,
    row_struct_without_text,
    flatten_row_struct,
    text_or_empty,
    word_count,
)
from emberline.llm.flow import allocate_capped_shares, solve_min_cost_flow
from emberline.llm.joins import salted_join
from emberline.llm.staging import save, workspace
from emberline.operators.series import Fold, Series

MAX_PATTERNS = 100_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# The serial number only breaks ties between identical rows, so it cannot change the mix.
_TAPE_ORDER = ("lot", "variant", "serial")
_PLAN_SCHEMA = (
    "sources array<string>, pattern int, pattern_size long, passes long, remainder long, "
    "stretches array<struct<source: string, source_size: long, target: double, start: long, stop: long>>"
)


def plan_mix(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return every row without its text, adding its ``size`` in words, its ``copies`` in the mix, and its ``uses``.

    ``sources`` is an array of source names. ``weights`` maps names to weights, or is a function that returns
    weights for the list of all names, sorted by code point with null last. The word budget is ``scale`` times the
    total word count. Each target is capped at ``max_copies`` times its source's size, and any excess is
    redistributed. ``uses`` lists the ``source_size``, ``target`` and sampled ``copies`` for each source of the row.

    Documents are sampled whole, at most ``max_copies`` times, so each source ends up within about one document of
    its target. It falls short only if overlapping sources need more words than their documents can supply. A null
    name is treated as a regular source. Rows with no sources or no words are not sampled. Duplicate rows count as
    separate documents. Raises ``ValueError`` if there are more than ``MAX_PATTERNS`` distinct source sets. Empty
    input returns no rows. Output columns overwrite existing columns of the same name.
    """
    source_set = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    metadata = docs.select(
        row_struct_without_text(),
        source_set.alias("sources"),
        word_count(text_or_empty()).alias("size"),
        F.xxhash64(document_key(), F.lit(seed)).alias("lot"),
        F.xxhash64(row_struct_without_text().cast("string")).alias("variant"),
        F.monotonically_increasing_id().alias("serial"),
    )
    with workspace(docs.sparkSession) as save_result:
        staged_metadata = save(metadata)
        plan = _plan_patterns(staged_metadata, weights, scale, max_copies)
        sampled = save_result(
            _draw(
                staged_metadata.join(
                    F.broadcast(plan.drop("stretches")), "sources"
                ).drop("sources")
            )
        )

    with_ranges = sampled.join(
        F.broadcast(plan.select("pattern", "stretches")), "pattern"
    )
    source_usage = F.transform(
        "stretches",
        lambda source_range: source_range.withField(
            "copies",
            _copies_before(source_range["stop"])
            - _copies_before(source_range["start"]),
        ).dropFields("start", "stop"),
    )
    return flatten_row_struct(
        with_ranges, size=F.col("size"), copies=F.col("copies"), uses=source_usage
    )


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by :func:`plan_mix`: one row per sampled copy, with its source in ``taken_for``."""
    join_key = F.struct(
        document_key().alias("document"), sources.cast("array<string>").alias("sources")
    )
    keyed_docs = docs.select("doc_id", "text", join_key.alias("key"))
    source_usage = plan_mix(
        keyed_docs, F.col("key.sources"), weights, scale, max_copies, seed
    ).select("key", F.inline("uses"))
    copies = source_usage.select(
        "key",
        F.explode(F.array_repeat("source", F.col("copies").cast("int"))).alias(
            "source"
        ),
    )
    numbered_copies = save(copies.withColumn("serial", F.monotonically_increasing_id()))
    return flatten_row_struct(
        salted_join(numbered_copies, deduplicate_by_key(docs, join_key), "key"),
        taken_for=F.col("source"),
    )


def _plan_patterns(
    metadata: DataFrame, weights: Weights, scale: float, max_copies: int
) -> DataFrame:
    """Return one row per pattern (at most ``MAX_PATTERNS``) with its full passes, remainder and per-source ranges."""
    spark = metadata.sparkSession
    pattern_totals = metadata.groupBy("sources").agg(F.sum("size").alias("size"))
    patterns = pattern_totals.orderBy("sources").limit(MAX_PATTERNS + 1).collect()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"There are more than {MAX_PATTERNS} sets of sources; mix by coarser sources."
        )

    source_names = sorted(
        {name for pattern in patterns for name in pattern.sources},
        key=lambda name: (name is None, name),
    )
    source_id_by_name = {name: index for index, name in enumerate(source_names)}
    pattern_sources = [
        [source_id_by_name[name] for name in pattern.sources] for pattern in patterns
    ]
    pattern_sizes = [pattern.size for pattern in patterns]
    source_sizes = [0] * len(source_names)
    for size, source_ids in zip(pattern_sizes, pattern_sources):
        for source_id in source_ids:
            source_sizes[source_id] += size
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = allocate_capped_shares(
        scale * sum(pattern_sizes),
        source_weights,
        [max_copies * size for size in source_sizes],
    )

    plan_rows = []
    for pattern_id, allocation in enumerate(
        solve_min_cost_flow(
            pattern_sizes,
            pattern_sources,
            [round(target) for target in targets],
            max_copies,
        )
    ):
        bounds, pattern = [0, *accumulate(allocation.values())], patterns[pattern_id]
        source_ranges = [
            (source_names[s], source_sizes[s], targets[s], *bounds[i : i + 2])
            for i, s in enumerate(allocation)
        ]
        full_passes, remainder = divmod(bounds[-1], pattern.size or 1)
        plan_rows.append(
            (
                pattern.sources,
                pattern_id,
                pattern.size,
                full_passes,
                remainder,
                source_ranges,
            )
        )
    return spark.createDataFrame(plan_rows, _PLAN_SCHEMA)


def _draw(docs: DataFrame) -> DataFrame:
    """Add each document's word ``offset`` within its pattern's sequence and its number of sampled ``copies``.

    After the full passes, a final partial pass selects the documents that fit within the remaining word budget.
    At most one adjustment then minimises the difference from that budget: adding a later document, or swapping
    an earlier one for the document that crosses the cutoff. Running totals for large patterns are computed in slices.
    """
    running_totals = Series(docs, ["pattern"], _TAPE_ORDER).running(
        {"through": Fold(F.sum, F.col("size"))}
    )
    with_offsets = save(
        running_totals.withColumn("offset", F.col("through") - F.col("size")).drop(
            "through", *_TAPE_ORDER
        )
    )

    size = F.col("size")
    remaining_budget = F.col("remainder") - F.col("offset")
    fits_budget = size <= remaining_budget
    crosses_cutoff = (remaining_budget > 0) & (remaining_budget < size)
    cutoffs = with_offsets.filter(crosses_cutoff).select(
        "pattern",
        remaining_budget.alias("short"),
        (size - remaining_budget).alias("over"),
    )
    budget_error = F.abs(
        size - F.when(fits_budget, F.col("over")).otherwise(F.col("short"))
    )
    candidates = with_offsets.join(F.broadcast(cutoffs), "pattern").filter(
        (size > 0) & (budget_error < F.col("short"))
    )
    adjustments = candidates.groupBy("pattern").agg(
        F.min(F.struct(budget_error, "offset", fits_budget.alias("trade"))).alias(
            "change"
        )
    )
    is_selected = fits_budget | (
        crosses_cutoff & F.col("change.trade").eqNullSafe(True)
    )
    in_last_pass = F.when(
        F.col("offset") == F.col("change.offset"), ~fits_budget
    ).otherwise(is_selected)
    copies = F.when(size > 0, F.col("passes") + in_last_pass.cast("long")).otherwise(0)
    return with_offsets.join(F.broadcast(adjustments), "pattern", "left").withColumn(
        "copies", copies
    )


def _copies_before(position: Column) -> Column:
    """Count a document's copies whose midpoint precedes ``position``. At the end of the sequence, count all copies."""
    midpoint = F.col("offset") + F.col("size") / 2
    pattern_size = F.col("pattern_size")
    n_preceding = F.greatest(
        F.ceil(F.try_divide(position - midpoint, pattern_size)), F.lit(0)
    )
    at_end = position >= F.col("passes") * pattern_size + F.col("remainder")
    return F.when(at_end, F.col("copies")).otherwise(F.least(n_preceding, "copies"))
