"""Exact top-k search by inner product, using branch and bound over columns.

Implements BOND from de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
Vectors are stored in columnar layout. Scores accumulate one block of dimensions at a time, and
after each block, candidates whose upper bound falls below the k-th best score are pruned.

Queries and candidates are both partitioned into blocks, and a task holds one block of each, so
neither side is broadcast or has to fit in memory.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INT64_INFO = np.iinfo(np.int64)
# Bounds are computed in doubles and widened by this relative tolerance to cover rounding error.
_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite.

    Results are clamped to the 64-bit integer range.
    """
    is_valid = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return an integer matrix with one row per vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _remaining_norms(blocks: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the remaining dimensions before each block and after the last."""
    squared_norms = np.square(blocks).sum(axis=1)
    return np.sqrt(
        np.cumsum(np.concatenate([squared_norms, 0 * squared_norms[:1]])[::-1], axis=0)[
            ::-1
        ]
    )


class ColumnBlock:
    """Candidate vectors in columnar layout, indexed by (dimension block, dimension, candidate)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.columns = np.ascontiguousarray(vectors.T, float).reshape(
            -1, step, len(ids)
        )
        self.remaining = _remaining_norms(self.columns)

    def survivors(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the candidates that the bounds cannot prune from the top ``k``."""
        query_blocks = query.astype(float).reshape(self.columns.shape[:2])
        query_norms = _remaining_norms(query_blocks)
        tolerance = _TOLERANCE * query_norms[0] * self.remaining[0].max()
        active = np.arange(len(self.ids))
        threshold = -np.inf
        scores = np.where(self.ids == query_id, -np.inf, 0.0)
        for n_processed, (query_block, columns) in enumerate(
            zip(query_blocks, self.columns), 1
        ):
            if len(active) <= k:
                break
            scores += query_block @ (
                columns if len(active) == len(self.ids) else columns.take(active, 1)
            )
            # The full scores of the current top k give a lower bound on the final k-th score.
            top_indices = np.argpartition(scores, -k)[-k:]
            remaining_scores = np.tensordot(
                query_blocks[n_processed:],
                self.columns[n_processed:, :, active[top_indices]],
                2,
            )
            threshold = max(
                threshold, (scores[top_indices] + remaining_scores).min() - tolerance
            )
            keep_mask = (
                scores + query_norms[n_processed] * self.remaining[n_processed, active]
                >= threshold
            )
            active = active[keep_mask]
            scores = scores[keep_mask]
        return active[self.ids[active] != query_id]

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and integer scores of the top ``k`` candidates."""
        active = self.survivors(query_id, query, k)
        vectors = self.vectors[active]
        if (
            np.linalg.norm(query) * self.remaining[0, active].max(initial=0)
            > _INT64_INFO.max / 2
        ):
            vectors = vectors.astype(object)
            query = query.astype(object)
        scores = np.clip(vectors @ query, -_INT64_INFO.max, _INT64_INFO.max).astype(
            np.int64
        )
        top_indices = np.lexsort((self.ids[active], -scores))[:k]
        return self.ids[active[top_indices]], scores[top_indices]


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dimensions_per_step: int = 16,
    components_per_block: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches a candidate with
    the same id, and ties are broken by ascending id. Rows with a null id, vector or component are
    skipped. Shorter vectors are zero-padded, and scores saturate at 64 bits. Duplicate candidates
    can be returned more than once; queries are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored.
    """
    if min(k, dimensions_per_step, components_per_block) < 1:
        raise ValueError("k and the block sizes must be positive")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        return df.filter(
            F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
        )

    def count_blocks(df: DataFrame) -> int:
        n_components = df.agg(F.sum(F.greatest(F.size("vector"), F.lit(1)))).first()[0]
        return math.ceil((n_components or 1) / components_per_block)

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        return df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
        ).withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))),
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            max_length = max(
                pc.max(pc.list_value_length(t["vector"])).as_py()
                for t in (query_table, candidate_table)
            )
            width = (
                max(1, math.ceil(max_length / dimensions_per_step))
                * dimensions_per_step
            )
            block = ColumnBlock(
                candidate_table["vec_id"].to_numpy(),
                _pad_vectors(candidate_table["vector"], width),
                dimensions_per_step,
            )
            for query_id, query in zip(
                query_table["vec_id"].to_numpy(),
                _pad_vectors(query_table["vector"], width),
            ):
                ids, scores = block.top(query_id, query, k)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    queries = (
        select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = select_valid_vectors(candidates)
    row_axis = ("row", count_blocks(queries))
    column_axis = ("column", count_blocks(candidates))
    top_k_per_tile = (
        assign_tiles(queries, *row_axis, *column_axis)
        .groupBy("row", "column")
        .cogroup(
            assign_tiles(candidates, *column_axis, *row_axis).groupBy("row", "column")
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_k_per_tile.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
