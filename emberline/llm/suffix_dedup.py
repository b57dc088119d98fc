"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Building one BWT for the whole corpus would shuffle every suffix in each refinement round. Instead, suffixes
are partitioned so that those which can share a long prefix are co-located in one small merge:

1. Each minimum-length substring selects a content-defined *anchor* within itself, so identical substrings
   select identical anchors. A substring whose anchor is unique in the corpus cannot be a duplicate.
2. The remaining substrings are keyed by their anchor's *home*, the page where it first occurs. Adjacent
   substrings usually share a home and are shuffled as one segment (``piece``). Identical segments are
   counted and deduplicated.
3. Homes are hashed to merge groups and their segments to shards. A BWT is built per shard, each group's
   BWTs are merged, and intervals with a long common prefix identify the duplicates.

A passage shared by many documents skews its home with segments that differ only at their boundaries. These
segments are repartitioned with whole substrings as anchors, which trims the boundaries so they deduplicate.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, bwt
from emberline.llm.blocks import (
    NOT_REPEATED,
    find_duplicate_segments,
    assign_blocks,
    remove_spans,
    total_bytes,
    documents_to_segments,
)
from emberline.llm.corpus import flatten_row_struct
from emberline.llm.joins import lookup_join, salted_join
from emberline.llm.staging import save, workspace
from emberline.session import get_shuffle_parallelism

MIN_REPEAT_BYTES = 400
MERGE_BYTES = 1 << 18
CROWDED_HOME_BYTES = 1 << 19
SHARDS_PER_MERGE = 4

_PAGE_BYTES = 4096
# With whole substrings as anchors, a home's segments are substrings of its page: at most 64 * 65 / 2 distinct ones.
_SMALL_PAGE_BYTES = 64
_ORDER_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the input.

    Adds ``kept_bytes`` and ``removed``, the maximal byte ranges that were removed. A range may split a
    character, so the remaining text is binary. Bytes are compared exactly; hashes are only used for partitioning.

    All occurrences are removed, including overlapping ones within a document and those in duplicate rows.
    Matches never span documents. Null, empty and shorter texts are left intact, and ids are ignored. Empty
    input returns no rows. Output columns overwrite existing columns with the same names.
    """
    if min_length < 2 * _ORDER_BYTES:
        raise ValueError(f"Repeats must be at least {2 * _ORDER_BYTES} bytes long.")
    corpus = assign_blocks(docs)
    with workspace(docs.sparkSession) as save_result:
        occurrences, pieces = _partition_segments(
            documents_to_segments(corpus), min_length
        )
        repeats = save(_merge_transforms(pieces, min_length), bulky=True)
        matches = salted_join(occurrences, repeats, "piece").select(
            "block", "start", F.inline("repeats")
        )
        start, end = (F.col("start") + F.col(bound) for bound in ("first", "stop"))
        spans = save_result(
            matches.select("block", start.alias("start"), end.alias("end"))
        )
    return flatten_row_struct(
        remove_spans(corpus, spans), kept_bytes=F.col("kept"), removed=F.col("removed")
    )


def _partition_segments(
    segments: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``piece``'s occurrences, and the distinct segments with ``home``, ``text`` and ``copies``."""
    occurrences, pieces = _partition_by_anchor(
        segments, min_length, min_length // 2, _PAGE_BYTES
    )
    home_sizes = pieces.groupBy("home").agg(F.sum("size").alias("load"))
    skewed_homes = save(home_sizes.filter(F.col("load") > CROWDED_HOME_BYTES))
    results = [(occurrences, pieces)]
    if not skewed_homes.isEmpty():
        non_skewed = [
            lookup_join(df, skewed_homes, "home", "left")
            .filter(F.isnull("load"))
            .drop("load")
            for df in results[0]
        ]
        results = [
            non_skewed,
            _partition_by_anchor(
                lookup_join(occurrences, skewed_homes, "home"),
                min_length,
                min_length,
                _SMALL_PAGE_BYTES,
            ),
        ]
    occurrences, pieces = (reduce(DataFrame.unionByName, dfs) for dfs in zip(*results))
    return save(occurrences.select("piece", "block", "start")), pieces


def _partition_by_anchor(
    pieces: DataFrame, min_length: int, anchor_bytes: int, page_bytes: int
) -> tuple[DataFrame, DataFrame]:
    extract_anchors = partial(
        _Anchors, length=min_length, anchor_bytes=anchor_bytes, page_bytes=page_bytes
    )
    n_anchors = total_bytes(pieces) * 2 / (min_length - anchor_bytes + 2)
    candidates = find_duplicate_segments(
        pieces, extract_anchors, n_anchors, with_homes=True
    )
    key_prefix = F.format_string(f"{anchor_bytes}:%d:", "home").cast("binary")
    occurrences = candidates.withColumn(
        "piece", F.unhex(F.sha2(F.concat(key_prefix, "text"), 256))
    )
    distinct = occurrences.groupBy("piece", "home", "text").agg(
        F.count("*").alias("copies")
    )
    return occurrences, save(
        distinct.withColumn("size", F.octet_length("text")), bulky=True
    )


def _merge_transforms(pieces: DataFrame, min_length: int) -> DataFrame:
    """Build and merge the shard BWTs, returning each ``piece`` with ``repeats`` and their byte ranges."""
    n_groups = (pieces.agg(F.sum("size")).first()[0] or 0) // MERGE_BYTES + 1
    sharded = pieces.withColumns(
        {
            "group": F.pmod(F.xxhash64("home"), F.lit(n_groups)),
            "shard": F.pmod(F.xxhash64("piece"), F.lit(SHARDS_PER_MERGE)),
        }
    )
    # Fix the partition count: these stages cost far more per byte than adaptive query execution assumes.
    n_partitions = get_shuffle_parallelism(pieces.sparkSession)
    shards = sharded.repartition(n_partitions, "group", "shard").groupBy(
        "group", "shard"
    )
    transforms = shards.applyInArrow(
        _transform_shard,
        "group long, preceding binary, pieces array<struct<piece: binary, copies: long, size: int, head: long>>",
    )
    groups = transforms.repartition(n_partitions, "group").groupBy("group")
    return groups.applyInArrow(
        lambda group: _find_repeats(group, min_length),
        "piece binary, repeats array<struct<first: long, stop: long>>",
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    preceding, heads = bwt.transform(*arrays.flatten(pieces["text"]))
    metadata = pieces.select(["piece", "copies", "size"]).append_column(
        "head", pa.array(heads)
    )
    fields = [column.combine_chunks() for column in metadata.columns]
    return pa.table(
        {
            "group": pieces["group"][:1],
            "preceding": arrays.to_binary_array(preceding, [0, len(preceding)]),
            "pieces": arrays.to_list_array(
                pa.StructArray.from_arrays(fields, metadata.column_names),
                [0, len(heads)],
            ),
        }
    )


def _find_repeats(shards: pa.Table, min_length: int) -> pa.Table:
    transforms = [
        bwt.BurrowsWheelerTransform(
            np.frombuffer(preceding.as_buffer(), np.uint8),
            pieces.values.field("head").to_numpy(),
        )
        for preceding, pieces in zip(shards["preceding"], shards["pieces"])
    ]
    merged = bwt.merge(transforms, min_length)
    pieces = pc.list_flatten(shards["pieces"]).combine_chunks()

    # Count only suffixes of at least the minimum length, each weighted by its segment's occurrence count.
    n_suffixes = pieces.field("size").to_numpy() - min_length + 1
    piece_idx = np.repeat(np.arange(len(pieces)), n_suffixes)
    position = arrays.concat_ranges(0, n_suffixes)
    interval_by_row = np.empty(len(merged.interleave), np.int64)
    interval_by_row[merged.interleave] = arrays.lengths_to_offsets(
        merged.common < min_length
    )
    interval = interval_by_row[
        bwt.inverse_suffix_array(merged, n_suffixes.max())[piece_idx, position]
    ]
    is_repeated = (
        np.bincount(interval, pieces.field("copies").to_numpy()[piece_idx]) > 1
    )[interval]

    piece_idx = piece_idx[is_repeated]
    position = position[is_repeated]
    first, last = arrays.run_bounds(
        arrays.run_start_mask(piece_idx)
        | arrays.run_start_mask(position - np.arange(len(position)))
    )
    spans = pa.StructArray.from_arrays(
        [position[first], position[last] + min_length], ["first", "stop"]
    )
    affected_idx, n_spans = np.unique(piece_idx[first], return_counts=True)
    repeats = arrays.to_list_array(spans, arrays.lengths_to_offsets(n_spans))
    return pa.table(
        {"piece": pieces.field("piece").take(affected_idx), "repeats": repeats}
    )


class _Anchors:
    """Anchors for all fixed-length substrings in a batch of segments. Each covers a run of consecutive substrings."""

    def __init__(
        self, pieces: pa.Table, length: int, anchor_bytes: int, page_bytes: int
    ):
        self._length = length
        self._page_bytes = page_bytes
        self._data, offsets = arrays.flatten(pieces["text"])
        substring_starts = arrays.concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
        )
        minimizers = _minimizers(self._data, length - anchor_bytes + 1)[
            substring_starts
        ]
        first, last = arrays.run_bounds(arrays.run_start_mask(minimizers))
        anchors = minimizers[first].astype(np.int64)
        self._first = substring_starts[first]
        self._last = substring_starts[last]
        self._shift = (pieces["start"].to_numpy() - offsets[:-1])[
            np.searchsorted(offsets, anchors, "right") - 1
        ]
        self.places = anchors + self._shift
        self.prints = _rolling_hashes(self._data, anchors, anchor_bytes).reshape(-1, 1)

    def cut(self, homes: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        is_repeated = homes != NOT_REPEATED
        pages = (homes[is_repeated] // self._page_bytes).view(np.int64)
        first = self._first[is_repeated]
        last = self._last[is_repeated]
        shift = self._shift[is_repeated]
        run_starts, run_ends = arrays.run_bounds(
            arrays.run_start_mask(pages) | (first != np.roll(last, 1) + 1)
        )

        # Periodic text maps to a single home regardless of its length, so also split runs by length.
        stride = 2 * self._page_bytes
        n_parts = (last[run_ends] - first[run_starts]) // stride + 1
        run_starts = np.repeat(run_starts, n_parts)
        run_ends = np.repeat(run_ends, n_parts)
        starts = first[run_starts] + stride * arrays.concat_ranges(0, n_parts)
        ends = np.minimum(starts + stride - 1, last[run_ends]) + self._length
        text = arrays.slices_to_binary_array(self._data, starts, ends)
        return {
            "start": starts + shift[run_starts],
            "text": text,
            "home": pages[run_starts],
        }


def _minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position with the lowest eight-byte hash in each sliding window, taking the first on ties."""
    padded = np.concatenate([data, np.zeros(_ORDER_BYTES, np.uint8)])
    keys = np.ndarray(len(data), "<u8", padded, strides=(1,)) * arrays.GOLDEN_GAMMA
    keys.view("<u4")[::2] = np.arange(len(data), dtype=np.uint32)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.uint32)


def _rolling_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of ``length`` bytes at each start offset, in time independent of ``length``."""
    powers = np.cumprod(np.full(len(data) + 1, arrays.GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[:-1] * data, out=prefix_sums[1:])
    last_power_inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return arrays.mix64(
        (prefix_sums[starts + length] - prefix_sums[starts])
        * powers[len(data) - starts]
        * last_power_inverse
    )
