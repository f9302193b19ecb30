"""Exact cosine nearest-neighbour search, using a block matrix join with int8 pruning.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is
processed by one task, so neither side has to fit in memory. Within a tile, the product of the
quantized vectors estimates every cosine with a known error bound. Only pairs whose upper bound
reaches a query's k-th best lower bound are rescored in double precision and considered for its
top-k heap. Pruning never drops a true neighbour.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from loanmart.llm.arrays import from_list_array, group_offsets, concat_ranges

BLOCK_ROWS = 8192

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Side length of the subtiles multiplied at once, and vector components rescored per batch.
_SUBTILE_SIZE = 1024
_RESCORE_BATCH_VALUES = 2**21

# Allows for floating-point rounding in the error bounds themselves.
_SCORE_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's `k` nearest candidates as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. Rows are skipped if the id is null, or if the vector is
    null, empty, zero or has a null or non-finite component. Only vectors of equal dimension are
    compared; among those, duplicate ids keep the lexicographically smallest vector.

    Args:
        block_rows: approximate number of rows per side in a task. Shuffle size is inversely
            proportional to this value.
    """
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    left = _replicate_to_tiles(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    right = _replicate_to_tiles(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    tile_keys = ["dimensions", "query_block", "candidate_block"]

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(k, query_rows, candidate_rows)

    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    tile_neighbours = tiles.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_neighbours.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return the lexicographically smallest valid `vector` per `id` and `dimensions`.

    Duplicate ids are aggregated before the shuffle, so a heavily repeated id cannot overload the
    block it hashes to.
    """
    vector = col("embedding")
    # Spark orders NaN above infinity, so the min and max show whether all components are finite.
    max_abs = greatest(F.abs(array_min(vector)), F.abs(array_max(vector)))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & forall(vector, isnotnull)
    return (
        rows.filter(col("vec_id").isNotNull() & is_valid)
        .groupBy(
            col("vec_id").cast("long").alias("id"), size(vector).alias("dimensions")
        )
        .agg(F.min(vector).alias("vector"))
    )


def _replicate_to_tiles(
    rows: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each valid vector to a block and replicate it for every block of the other side."""
    return select_valid_vectors(rows).select(
        "*",
        pmod(xxhash64("id"), lit(num_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )


class _QuantizedBlock:
    """The vectors on one side of a tile, with their int8 quantization.

    `codes * steps` approximates each unit vector, and `errors` holds the L2 norm of the residual.
    """

    def __init__(self, rows: pa.Table) -> None:
        values, _ = from_list_array(rows["vector"].combine_chunks())
        self.ids = rows["id"].to_numpy()
        vectors = values.astype(np.float64).reshape(len(rows), -1)

        # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1))
        self.vectors = np.ldexp(vectors, -exponents[:, None])
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.steps = np.abs(unit_vectors).max(axis=1) / 127
        self.codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.steps[:, None], axis=1
        )

    def squares(self) -> list[slice]:
        return [
            slice(start, start + _SUBTILE_SIZE)
            for start in range(0, len(self.ids), _SUBTILE_SIZE)
        ]


def _search_tile(k: int, query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        return _NEIGHBOUR_SCHEMA.empty_table()
    queries = _QuantizedBlock(query_rows)
    candidates = _QuantizedBlock(candidate_rows)
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for query_slice in queries.squares():
        for candidate_slice in candidates.squares():
            thresholds = np.array(
                [
                    heap[0][0] if len(heap) == k else -np.inf
                    for heap in heaps[query_slice]
                ]
            )
            rows, columns = _prune_candidate_pairs(
                k, queries, query_slice, candidates, candidate_slice, thresholds
            )
            scores = _compute_cosine_similarities(queries, rows, candidates, columns)
            _update_top_k_heaps(k, heaps, rows, candidates.ids[columns], scores)
    neighbours = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for score, negated_id in heap
    ]
    return pa.Table.from_pylist(neighbours, _NEIGHBOUR_SCHEMA)


def _prune_candidate_pairs(
    k: int,
    queries: _QuantizedBlock,
    query_slice: slice,
    candidates: _QuantizedBlock,
    candidate_slice: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of a subtile that may reach the top k, based on quantized scores."""
    # NumPy matmul is only fast for floats, which are exact as long as the sums fit the mantissa.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = (
        queries.codes[query_slice].astype(exact_dtype)
        @ candidates.codes[candidate_slice].astype(exact_dtype).T
    )
    estimates = (
        dot_products
        * queries.steps[query_slice, None]
        * candidates.steps[candidate_slice]
    )
    is_different_id = queries.ids[query_slice, None] != candidates.ids[candidate_slice]
    query_errors = queries.errors[query_slice, None]
    error_bounds = (
        query_errors
        + _SCORE_TOLERANCE
        + (1 + query_errors) * candidates.errors[candidate_slice]
    )
    if estimates.shape[1] >= k:
        lower_bounds = np.where(is_different_id, estimates - error_bounds, -np.inf)
        thresholds = np.maximum(
            thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
        )
    rows, columns = np.nonzero(
        is_different_id & (estimates + error_bounds >= thresholds[:, None])
    )
    return rows + query_slice.start, columns + candidate_slice.start


def _compute_cosine_similarities(
    queries: _QuantizedBlock,
    rows: np.ndarray,
    candidates: _QuantizedBlock,
    columns: np.ndarray,
) -> np.ndarray:
    dot_products = np.empty(len(rows))
    batch_size = max(1, _RESCORE_BATCH_VALUES // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        terms = queries.vectors[rows[batch]] * candidates.vectors[columns[batch]]
        dot_products[batch] = terms.sum(axis=1)
    return dot_products / (queries.norms[rows] * candidates.norms[columns])


def _update_top_k_heaps(
    k: int, heaps: list, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> None:
    """Push each query's top `k` pairs onto its min-heap, whose root is its worst neighbour."""
    order = np.lexsort((ids, -scores, rows))
    query_offsets = group_offsets(rows[order])
    top_k = order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    for row, vec_id, score in zip(
        rows[top_k].tolist(), ids[top_k].tolist(), scores[top_k].tolist()
    ):
        push = heapq.heappushpop if len(heaps[row]) == k else heapq.heappush
        push(heaps[row], (score, -vec_id))
