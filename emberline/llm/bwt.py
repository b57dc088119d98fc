"""Burrows-Wheeler transforms (BWT) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan (2014) and derives longest common prefixes (LCP) as in Egidi and Manzini (2017),
except that each pass doubles the refined depth instead of extending it by one symbol. Every string ends in a
unique terminator, so no common prefix crosses a string boundary.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from emberline.llm import arrays


class BurrowsWheelerTransform(NamedTuple):
    """BWT of a string collection: the byte preceding each sorted suffix, and the row at which each string starts."""

    preceding: np.ndarray
    heads: np.ndarray


class MergedTransform(NamedTuple):
    """Several transforms merged into one sort order. Rows are numbered consecutively across the transforms."""

    interleave: np.ndarray
    """All rows, sorted by suffix up to the merge depth."""

    common: np.ndarray
    """The LCP length of adjacent rows in ``interleave``, capped at the merge depth."""

    successor: np.ndarray
    """For each row, the row of its suffix without the first byte. A terminator is its own successor."""

    heads: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard's strings."""
    string_ids = np.arange(len(offsets) - 1)
    rank = _rank_suffixes(
        np.insert(data.astype(np.int64) + len(string_ids), offsets[1:], string_ids)
    )
    preceding = np.empty(len(rank), np.uint8)
    preceding[rank] = np.roll(np.insert(data, offsets[1:], 0), 1)
    return BurrowsWheelerTransform(preceding, rank[offsets[:-1] + string_ids])


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedTransform:
    """Interleave the shards' rows by the first ``depth`` bytes of their suffixes, using only the transforms.

    The interleave starts with one block per first byte. Each pass splits a block by the blocks in which its
    suffixes continue. Rows within a shard are already sorted, so a pass only merges runs; single-row blocks are
    final and are skipped in later passes.
    """
    keys, successor, heads = _invert_lf_mapping(shards)
    n_rows = len(keys)
    interleave = np.empty(n_rows, np.int32)
    block = np.empty(n_rows, np.int32)
    active_rows = slots = np.arange(n_rows)
    jump, passes = successor, []
    while True:
        order = np.argsort(keys, kind="stable")
        rows = active_rows[order]
        interleave[slots] = rows
        block[rows], tied = _split_blocks(keys[order], slots)
        passes.append((block.copy(), jump))
        if not tied.any() or 1 << len(passes) - 1 >= depth:
            return MergedTransform(
                interleave,
                np.minimum(_compute_lcp(interleave, passes), depth),
                successor,
                heads,
            )
        still_active = np.empty_like(tied)
        still_active[order] = tied
        active_rows = active_rows[still_active]
        slots = slots[tied]
        keys = block[active_rows].astype(np.int64) << 32 | block.take(jump[active_rows])
        jump = jump.take(jump)


def inverse_suffix_array(merged: MergedTransform, n_positions: int) -> np.ndarray:
    """Return a matrix of suffix rows by string and position. Positions past the end map to the terminator's row."""
    rows = np.empty((n_positions, len(merged.heads)), np.int32)
    rows[0] = merged.heads
    for position in range(1, n_positions):
        rows[position] = merged.successor.take(rows[position - 1])
    return rows.T


def _rank_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, starting from as many symbols as fit in one integer."""
    n_symbols = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    depth = 63 // bits
    padded = np.append(symbols, np.zeros(depth, np.int64))
    keys = np.zeros(n_symbols, np.int64)
    for step in range(depth):
        keys = keys << bits | padded[step : step + n_symbols]
    rank = np.empty(n_symbols, np.int64)
    suffixes = slots = np.arange(n_symbols)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        rank[suffixes], tied = _split_blocks(keys[order], slots)
        suffixes, slots = suffixes[tied], slots[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth *= 2
    return rank


def _split_blocks(
    sorted_keys: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each key, return the first slot of its block of equal keys and whether the block has other members."""
    is_block_start = arrays.run_start_mask(sorted_keys)
    return np.maximum.accumulate(slots * is_block_start), ~(
        is_block_start & np.roll(is_block_start, -1)
    )


def _invert_lf_mapping(
    shards: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert the last-to-first mappings to get each row's first symbol and successor, and each string's first row."""
    shard_offsets = arrays.lengths_to_offsets(
        [len(shard.preceding) for shard in shards]
    )
    first_columns, successors = [], []
    for offset, (preceding, heads) in zip(shard_offsets, shards):
        symbols = preceding.astype(np.int16)
        symbols[heads] = -1
        successor = np.argsort(symbols, kind="stable")
        first_column = symbols[successor] + shard_offsets[-1]
        successor += offset
        first_column[: len(heads)] = successor[: len(heads)] = offset + np.arange(
            len(heads)
        )
        first_columns.append(first_column)
        successors.append(successor.astype(np.int32))
    heads = [offset + shard.heads for offset, shard in zip(shard_offsets, shards)]
    return (
        np.concatenate(first_columns),
        np.concatenate(successors),
        np.concatenate(heads),
    )


def _compute_lcp(
    interleave: np.ndarray, passes: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP of adjacent rows, deepest pass first. Rows in one block of pass ``k`` share ``2 ** k`` bytes."""
    prev_rows = interleave[:-1].astype(np.int64)
    next_rows = interleave[1:].astype(np.int64)
    lcp = np.zeros(len(prev_rows), np.int32)
    for level, (block, jump) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(block[prev_rows] == block[next_rows])
        lcp[matches] += 1 << level
        prev_rows[matches], next_rows[matches] = (
            jump[prev_rows[matches]],
            jump[next_rows[matches]],
        )
    return lcp
