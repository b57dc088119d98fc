"""Approximate maximum inner product search using multi-probe LSH with exact reranking.

Each row is assigned to one bucket per hash table, and buckets are hashed into *cells* sized to fit in one
task. A query is sent once to each cell in which it probes a bucket. Cells with too many rows or queries are
split into tiles. Each tile scores only the probed buckets, and the top-k results are merged across all tiles
and tables.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.joins import lookup_join
from emberline.llm.stable_hashing import HashTables, VectorSpace, generate_hash_tables
from emberline.llm.staging import save, workspace
from emberline.session import get_shuffle_parallelism
from emberline.sources.parquet_table import empty_dataframe

N_TABLES = 8
TARGET_RECALL = 0.95
TUNING_QUERIES = 256
MAX_PROBES = 256
TILE_ROWS = 1 << 16
TILE_QUERIES = 1 << 12

# Approximate rows per bucket in the most selective hash tables tried during tuning.
_BUCKET_ROWS = 4
# In units of the typical distance from a query to its neighbours.
_SLOT_WIDTH = 2.5
_BLOCK_ROWS = 1024
_PRODUCT_SIDE = 128

_LOG = logging.getLogger(__name__)


class SearchPlan(NamedTuple):
    """Hash tables, the number of probes per table, and the recall measured on the tuning queries."""

    tables: HashTables
    n_probes: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = TARGET_RECALL,
    tuning_queries: int = TUNING_QUERIES,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are exact doubles, and ties are broken by the
    smaller id. The number of probes is tuned to ``target_recall`` against the exact results for at most
    ``tuning_queries`` queries. Queries with fewer than ``k`` results fall back to exhaustive search.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite value.
    Shorter vectors are zero-padded. Rows that share an id are treated as one item, which is never its own
    neighbour and appears once, with its highest score. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    with workspace(vectors.sparkSession) as persist_result:
        rows, queries = save(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors), k)
        ), save(_filter_valid_vectors(queries).distinct())
        if not (space := _infer_vector_space(rows, queries)):
            return empty_dataframe(
                vectors.sparkSession,
                "query_id long, rank int, vec_id long, score double",
            )

        exhaustive_plan = SearchPlan(
            generate_hash_tables(space, n_tables=1, n_functions=0),
            n_probes=1,
            recall=1.0,
        )
        sample_queries = save(
            queries.orderBy(F.xxhash64("vec_id", "embedding", F.lit(seed))).limit(
                tuning_queries
            )
        )
        ground_truth = _collect_ground_truth(
            _search(rows, sample_queries, exhaustive_plan, k), rows, sample_queries
        )
        plan = (
            _tune_search_plan(ground_truth, space, rows.count(), target_recall, seed)
            or exhaustive_plan
        )
        _LOG.info(
            "%d tables of %d functions, %d probes: recall %.3f",
            *plan.tables.factors.shape,
            *plan[1:],
        )

        results = save(_search(rows, queries, plan, k))
        complete_ids = results.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = save(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if plan is exhaustive_plan or incomplete_queries.isEmpty():
            return persist_result(results)
        return persist_result(
            results.join(complete_ids, "query_id", "semi").unionByName(
                _search(rows, incomplete_queries, exhaustive_plan, k)
            )
        )


def _infer_vector_space(rows: DataFrame, queries: DataFrame) -> VectorSpace | None:
    """Return a vector space that covers both inputs, or None if either is empty."""
    max_size = F.max(F.size("embedding"))
    dimension, largest_norm = rows.agg(
        max_size, F.max(F.aggregate("embedding", F.lit(0.0), F.hypot))
    ).first()
    (query_dimension,) = queries.agg(max_size).first()
    return (
        VectorSpace(max(dimension, query_dimension), largest_norm)
        if dimension and query_dimension
        else None
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    embedding_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector. Identical vectors always tie, so no other id can be returned."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        rows.distinct()
        .withColumn("copy", row_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _collect_ground_truth(
    exact_results: DataFrame, rows: DataFrame, sample_queries: DataFrame
) -> pa.Table:
    """Collect the query and neighbour vectors of the exact results, at most ``k`` pairs per tuning query."""
    query_vectors = sample_queries.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
    )
    pairs = rows.join(
        F.broadcast(exact_results.join(F.broadcast(query_vectors), "query_id")),
        "vec_id",
    )
    vector_aggs = (F.min(name).alias(name) for name in ("query", "embedding"))
    return pairs.groupBy("query_id", "vec_id", "score").agg(*vector_aggs).toArrow()


def _tune_search_plan(
    ground_truth: pa.Table,
    space: VectorSpace,
    n_rows: int,
    target_recall: float,
    seed: int,
) -> SearchPlan | None:
    """Find the most selective tables that reach the target recall within ``MAX_PROBES``, with the fewest probes."""
    if not len(ground_truth):
        return None
    queries, query_idx = np.unique(
        _to_matrix(ground_truth["query"], space.dimension), axis=0, return_inverse=True
    )
    neighbours = _to_matrix(ground_truth["embedding"], space.dimension)
    cosines = (
        ground_truth["score"].to_numpy()
        / np.linalg.norm(queries, axis=1)[query_idx]
        / space.largest_norm
    )
    width = _SLOT_WIDTH * math.sqrt(
        max(1e-6, 2 - 2 * np.quantile(cosines, 1 - target_recall))
    )

    # Add two standard errors to the target to allow for sampling error.
    required_recall = min(
        target_recall
        + 2 * math.sqrt(target_recall * (1 - target_recall) / len(ground_truth)),
        1,
    )
    for n_functions in range((n_rows // _BUCKET_ROWS).bit_length(), 0, -1):
        tables = generate_hash_tables(space, N_TABLES, n_functions, width, seed)
        probes_needed = np.full(len(ground_truth), MAX_PROBES + 1)
        for table_idx, buckets in enumerate(tables.buckets(neighbours).T):
            hits = (
                tables.probes(queries, table_idx, MAX_PROBES)[query_idx]
                == buckets[:, None]
            )
            probes_needed = np.minimum(
                probes_needed,
                np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, probes_needed),
            )
        n_probes = int(np.quantile(probes_needed, required_recall, method="higher"))
        if n_probes <= MAX_PROBES:
            return SearchPlan(
                tables, n_probes, float(np.mean(probes_needed <= n_probes))
            )
    return None


def _search(rows: DataFrame, queries: DataFrame, plan: SearchPlan, k: int) -> DataFrame:
    n_cells = rows.count() // TILE_ROWS + 1
    assign_cells = partial(_assign_rows_to_cells, tables=plan.tables, n_cells=n_cells)
    plan_probes = partial(_plan_probes, plan=plan, n_cells=n_cells)
    indexed_rows = save(
        rows.mapInArrow(assign_cells, f"cell long, {rows.schema.toDDL()}, bucket long"),
        bulky=True,
    )
    query_probes = save(
        queries.mapInArrow(
            plan_probes, f"cell long, {queries.schema.toDDL()}, buckets binary"
        ),
        bulky=True,
    )

    row_parts = indexed_rows.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("row_parts")
    )
    query_parts = query_probes.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_QUERIES).alias("query_parts")
    )
    tile_grid = save(row_parts.join(query_parts, "cell"))
    tile_keys = ["cell", "row_part", "query_part"]

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = lookup_join(df, tile_grid, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id", "embedding"), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return (
            replicated.drop(f"{salt_col}s", f"{replica_col}s")
            .repartition(get_shuffle_parallelism(df.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
        )

    tiles = group_by_tile(indexed_rows, "row_part", "query_part").cogroup(
        group_by_tile(query_probes, "query_part", "row_part")
    )
    dimension = plan.tables.space.dimension
    scored = tiles.applyInArrow(
        lambda tile_rows, tile_probes: _rerank(tile_rows, tile_probes, dimension, k),
        "query_id long, vec_id long, score double",
    )
    merged = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimension))
    matrix[
        np.arange(dimension) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], tables: HashTables
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of at most ``_BLOCK_ROWS`` rows, each with its embedding matrix."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch[start : start + _BLOCK_ROWS]
            yield block, _to_matrix(block["embedding"], tables.space.dimension)


def _buckets_to_cells(buckets: np.ndarray, table_idx: int, n_cells: int) -> np.ndarray:
    return (arrays.mix64(buckets.view(np.uint64)) % n_cells).astype(
        np.int64
    ) + table_idx * n_cells


def _assign_rows_to_cells(
    batches: Iterator[pa.RecordBatch], tables: HashTables, n_cells: int
) -> Iterator[pa.RecordBatch]:
    for block, matrix in _iter_blocks(batches, tables):
        for table_idx, buckets in enumerate(tables.buckets(matrix).T):
            with_cell = block.add_column(
                0, "cell", pa.array(_buckets_to_cells(buckets, table_idx, n_cells))
            )
            yield with_cell.append_column("bucket", pa.array(buckets))


def _plan_probes(
    batches: Iterator[pa.RecordBatch], plan: SearchPlan, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, cell) pair, listing the buckets to probe in that cell."""
    for block, matrix in _iter_blocks(batches, plan.tables):
        for table_idx in range(len(plan.tables.factors)):
            probes = plan.tables.probes(matrix, table_idx, plan.n_probes)
            probes = np.take_along_axis(
                probes,
                np.argsort(
                    _buckets_to_cells(probes, table_idx, n_cells), kind="stable"
                ),
                1,
            )
            cells = _buckets_to_cells(probes, table_idx, n_cells).reshape(-1)
            query_idx = np.repeat(np.arange(len(block)), probes.shape[1])
            starts = np.flatnonzero(
                arrays.run_start_mask(cells) | arrays.run_start_mask(query_idx)
            )
            with_cell = block.take(query_idx[starts]).add_column(
                0, "cell", pa.array(cells[starts])
            )
            yield with_cell.append_column(
                "buckets",
                arrays.to_binary_array(probes.reshape(-1), [*starts, probes.size]),
            )


def _rerank(rows: pa.Table, query_probes: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return the top ``k`` rows for each query in a tile.

    Candidates are selected by matrix multiplication. Its rounding error depends on a row's position, so the
    candidates are rescored with a fixed summation order to make identical vectors tie exactly.
    """
    if not len(rows) or not len(query_probes):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    rows = rows.sort_by("bucket")
    row_ids = rows["vec_id"].to_numpy()
    query_ids = query_probes["vec_id"].to_numpy()
    row_matrix, query_matrix = (
        _to_matrix(table["embedding"], dimension) for table in (rows, query_probes)
    )
    tolerance = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()

    top_k = _TopKBuffer(len(query_matrix), k)
    for block_queries, start, stop in _probed_blocks(
        rows["bucket"].to_numpy(), *arrays.flatten(query_probes["buckets"], np.int64)
    ):
        query_idx, row_idx = np.nonzero(
            query_matrix[block_queries] @ row_matrix[start:stop].T
            >= (top_k.floor - tolerance)[block_queries, None]
        )
        query_idx = block_queries[query_idx]
        row_idx = start + row_idx
        not_self_match = query_ids[query_idx] != row_ids[row_idx]
        query_idx = query_idx[not_self_match]
        row_idx = row_idx[not_self_match]
        top_k.add(
            query_idx,
            row_ids[row_idx],
            (query_matrix[query_idx] * row_matrix[row_idx]).sum(axis=1),
        )
    query_idx, vec_id, score = top_k.trim()
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_id, "score": score}
    )


def _probed_blocks(
    row_buckets: np.ndarray, probes: np.ndarray, probe_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (query indices, row start, row stop) blocks covering all probes. Rows must be sorted by bucket."""
    order = np.argsort(probes)
    probes, query_idx = probes[order], arrays.parent_indices(probe_offsets)[order]
    first_rows, last_rows = arrays.run_bounds(arrays.run_start_mask(row_buckets))
    probe_bounds = (
        np.searchsorted(probes, row_buckets[first_rows], side)
        for side in ("left", "right")
    )
    for first_row, last_row, probe_start, probe_stop in zip(
        first_rows, last_rows, *probe_bounds
    ):
        for row_idx, probe_idx in product(
            range(first_row, last_row + 1, _PRODUCT_SIDE),
            range(probe_start, probe_stop, _PRODUCT_SIDE),
        ):
            yield query_idx[
                probe_idx : min(probe_idx + _PRODUCT_SIDE, probe_stop)
            ], row_idx, min(row_idx + _PRODUCT_SIDE, last_row + 1)


class _TopKBuffer:
    """Track the running top ``k`` ids per query. Scores below a query's ``floor`` cannot enter its top ``k``."""

    def __init__(self, n_queries: int, k: int):
        self.floor = np.full(n_queries, -np.inf)
        self._k, self._n_added = k, 0
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def add(self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        self._parts.append((query_idx, vec_id, score))
        self._n_added += len(query_idx)
        if self._n_added > self._k * len(self.floor):
            self.trim()

    def trim(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vec_id, score = map(np.concatenate, zip(*self._parts))
        order = np.lexsort([vec_id, -score, query_idx])
        pair_ids = arrays.dense_ids(np.column_stack([query_idx[order], vec_id[order]]))
        order = order[arrays.run_start_mask(np.maximum.accumulate(pair_ids))]
        rank = arrays.concat_ranges(0, np.bincount(query_idx[order]))
        kth_idx = order[rank == self._k - 1]
        top_k_idx = order[rank < self._k]
        self.floor[query_idx[kth_idx]] = score[kth_idx]
        self._parts, self._n_added = [
            (query_idx[top_k_idx], vec_id[top_k_idx], score[top_k_idx])
        ], 0
        return self._parts[0]
