"""Split a corpus into numbered byte blocks, find positions with duplicate fingerprints, and remove spans.

Every byte is addressed by its ``block`` and an offset within it. A *segment* is a row ``block, start, text``
holding the bytes that start at one address; it never crosses documents. Blocks are assigned by size alone, so no
text, id or source can skew them. A block's fingerprints for one bucket are shuffled as one packed row, a *cell*.
This costs eight bytes per position when a block has more positions than there are buckets, and at worst one
ordinary row per position.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import schema_with_row, row_struct, text_or_empty
from emberline.llm.staging import save, workspace

BLOCK_BYTES = 1 << 20
BUCKET_PLACES = 1 << 20
PIECE_SCHEMA = "block long, start long, text binary"
NOT_REPEATED = np.iinfo(np.uint64).max

# Address padding after each document. It keeps spans apart and bounds the row count of a block of empty texts.
_GAP = 16
_SEEN_TWICE = np.uint32(1 << 31)


class Fingerprints(Protocol):
    """Fingerprints that an operator computes from one block's segments, which it receives sorted by address."""

    places: np.ndarray
    """Offsets within the block, in ascending order."""

    prints: np.ndarray
    """One row of 64-bit hashes per position."""

    def cut(self, homes: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return the segments to keep, as columns without ``block``. Unique positions have home ``NOT_REPEATED``."""


def assign_blocks(docs: DataFrame) -> DataFrame:
    """Return each document as ``row`` with its ``block`` and ``start``, materialized so that addresses are stable."""
    sized = docs.select(
        row_struct(),
        (F.octet_length(text_or_empty()).cast("long") + _GAP).alias("size"),
    )
    schema = schema_with_row(sized, {"block": "long", "start": "long"})
    return save(
        sized.mapInArrow(partial(_assign_addresses, block_bytes=BLOCK_BYTES), schema),
        bulky=True,
        compression="zstd",
    )


def documents_to_segments(blocks: DataFrame) -> DataFrame:
    """Convert each document to a single segment."""
    return blocks.select(
        "block", "start", F.col("row.text").cast("binary").alias("text")
    )


def total_bytes(pieces: DataFrame) -> int:
    return pieces.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def find_duplicate_segments(
    pieces: DataFrame,
    read: Callable[[pa.Table], Fingerprints],
    n_positions: float,
    with_homes: bool = False,
) -> DataFrame:
    """Fingerprint all segments with ``read``, and materialize the segments it extracts around duplicates.

    With ``with_homes``, each duplicate position is assigned a *home*, the smallest address with its fingerprint,
    and the result has a ``home`` column. ``n_positions`` is an estimate used to size the buckets. Fingerprints are
    deduplicated per block before the shuffle, so even a very common passage adds one bucket entry per block.
    """
    n_buckets = (
        int(n_positions // BUCKET_PLACES)
        + pieces.sparkSession.sparkContext.defaultParallelism
    )
    pieces = pieces.select("block", "start", "text")
    with workspace(pieces.sparkSession) as save_result:
        partition_fn = partial(_partition_fingerprints, read=read, n_buckets=n_buckets)
        cells = pieces.mapInArrow(
            partition_fn, "bucket long, block long, places binary, prints binary"
        )
        duplicates = cells.groupBy("bucket").applyInArrow(
            _find_duplicate_fingerprints, "block long, places binary, homes binary"
        )
        duplicates = save(
            duplicates if with_homes else duplicates.drop("homes"), bulky=True
        )
        by_block = pieces.groupBy("block").cogroup(duplicates.groupBy("block"))
        schema = f"{PIECE_SCHEMA}, home long" if with_homes else PIECE_SCHEMA
        return save_result(
            by_block.applyInArrow(
                lambda segments, matches: _extract_duplicate_segments(
                    segments, matches, read
                ),
                schema,
            ),
            bulky=True,
        )


def remove_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the address ranges ``block, start, end``, which may overlap, from the documents.

    Returns ``row``, the ``kept`` bytes, and the merged ``removed`` ranges, relative to the start of the text.
    """
    schema = schema_with_row(
        blocks, {"kept": "binary", "removed": "array<struct<start: long, end: long>>"}
    )
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(_remove_block_spans, schema)
    )


def _assign_addresses(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block = TaskContext.get().partitionId() << 32
    next_offset = 0
    for batch in batches:
        offsets = next_offset + arrays.lengths_to_offsets(batch["size"].to_numpy())
        block, start = np.divmod(offsets[:-1], block_bytes)
        next_offset = offsets[-1]
        yield pa.record_batch(
            {"row": batch["row"], "block": first_block + block, "start": start}
        )


def _partition_fingerprints(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[pa.Table], Fingerprints],
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one cell per block and bucket. A fingerprint's first 32 bits select the bucket; the rest is shuffled."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for first_row, last_row in zip(
            *arrays.run_bounds(arrays.run_start_mask(block_ids))
        ):
            fingerprints = read(pa.table(batch[first_row : last_row + 1]))
            hash_words = fingerprints.prints.view(np.uint32)
            ids = arrays.dense_ids(hash_words)
            first_indices = np.flatnonzero(
                arrays.run_start_mask(np.maximum.accumulate(ids))
            )
            positions = (
                fingerprints.places[first_indices].astype(np.uint32)
                | (np.bincount(ids) > 1) * _SEEN_TWICE
            )
            sorted_keys = np.sort(
                (hash_words[first_indices, 0] % n_buckets).astype(np.int64) << 32
                | np.arange(len(first_indices))
            )
            buckets = sorted_keys >> 32
            order = sorted_keys & 0xFFFFFFFF
            offsets = np.append(
                np.flatnonzero(arrays.run_start_mask(buckets)), len(buckets)
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block_ids[first_row]),
                    "places": arrays.to_binary_array(positions[order], offsets),
                    "prints": arrays.to_binary_array(
                        hash_words[first_indices[order], 1:], offsets
                    ),
                }
            )


def _find_duplicate_fingerprints(cells: pa.Table) -> pa.Table:
    """Return the duplicate positions and their home addresses for each cell of a bucket."""
    flagged_positions, offsets = arrays.flatten(cells["places"], np.uint32)
    positions = flagged_positions & ~_SEEN_TWICE
    cell_indices = arrays.parent_indices(offsets)
    ids = arrays.dense_ids(
        arrays.flatten(cells["prints"], np.uint32)[0].reshape(len(positions), -1)
    )
    duplicates = np.flatnonzero(
        (np.bincount(ids, 1 + (flagged_positions >= _SEEN_TWICE)) > 1)[ids]
    )
    positions = positions[duplicates]
    cell_indices = cell_indices[duplicates]
    ids = ids[duplicates]

    # Block ids are hashed to 31 bits. Colliding blocks share home addresses, which does not lose any results.
    blocks = cells["block"].to_numpy()
    homes = np.full(len(flagged_positions), NOT_REPEATED)
    np.minimum.at(
        homes,
        ids,
        (arrays.mix64(blocks.view(np.uint64)) >> 33 << 32)[cell_indices] | positions,
    )
    offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(cell_indices)), len(cell_indices)
    )
    return pa.table(
        {
            "block": blocks[cell_indices[offsets[:-1]]],
            "places": arrays.to_binary_array(positions, offsets),
            "homes": arrays.to_binary_array(homes[ids], offsets),
        }
    )


def _extract_duplicate_segments(
    pieces: pa.Table, duplicates: pa.Table, read: Callable[[pa.Table], Fingerprints]
) -> pa.Table:
    """Propagate each duplicate to all positions in the block with the same fingerprint, and extract the segments."""
    fingerprints = read(pieces.sort_by("start"))
    ids = arrays.dense_ids(fingerprints.prints)
    duplicate_ids = ids[
        np.searchsorted(
            fingerprints.places, arrays.flatten(duplicates["places"], np.uint32)[0]
        )
    ]
    homes = np.full(len(ids), NOT_REPEATED)
    homes[duplicate_ids] = (
        arrays.flatten(duplicates["homes"], np.uint64)[0]
        if "homes" in duplicates.column_names
        else 0
    )
    segments = fingerprints.cut(homes[ids])
    return pa.table(
        {
            "block": np.full(len(segments["start"]), pieces["block"][0].as_py()),
            **segments,
        }
    )


def _remove_block_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    docs = docs.sort_by("start")
    data, offsets = arrays.flatten(pc.struct_field(docs["row"], "text"))
    addresses = docs["start"].to_numpy()

    starts = np.sort(spans["start"].to_numpy())
    ends = np.sort(spans["end"].to_numpy())
    first, last = arrays.run_bounds(starts > np.append(-1, ends)[:-1])
    doc_indices = np.searchsorted(addresses, starts[first], "right") - 1
    starts = starts[first] - addresses[doc_indices]
    ends = ends[last] - addresses[doc_indices]

    keep_mask = np.ones(len(data), bool)
    for start, end in zip(offsets[doc_indices] + starts, offsets[doc_indices] + ends):
        keep_mask[start:end] = False
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    kept = arrays.to_binary_array(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
    removed = arrays.to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    return pa.table({"row": docs["row"], "kept": kept, "removed": removed})
