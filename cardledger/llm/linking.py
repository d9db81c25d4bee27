"""Find connected components of similar documents in groups of any size, without listing all pairs.

Each group is partitioned into tiles that fit in a task, which returns only a spanning forest per
tile. Members already known to be connected are never compared, so a group of n duplicates takes
about n comparisons. Members that remain disconnected are compared block by block, so no edge is
missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import batches
from cardledger.operators.graph import contract_to_stars
from cardledger.operators.lineage import materialize

# Takes two arrays of row indices and returns a mask of the linked pairs.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a LinkPredicate for a batch of items.
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]


def find_component_roots(
    tiles: np.ndarray, link_predicate: LinkPredicate
) -> np.ndarray:
    """Return the first row index of each row's component in its tile. Rows must be sorted by tile.

    All tiles are traversed together. Each step compares one reached row per tile (the pivot) with
    the tile's unreached rows. If no reached row is pending, the pivot starts a new component.
    """
    roots = np.full(len(tiles), -1)
    pending = np.arange(len(tiles))
    while len(pending):
        starts = batches.run_starts(tiles[pending])
        sizes = np.diff(starts, append=len(pending))
        pivot_priority = pending + len(tiles) * (roots[pending] < 0)
        pivots = np.minimum.reduceat(pivot_priority, starts) % len(tiles)
        roots[pivots] = np.where(roots[pivots] < 0, pivots, roots[pivots])
        pivots = np.repeat(pivots, sizes)
        is_unreached = roots[pending] < 0
        left = pivots[is_unreached]
        right = pending[is_unreached]
        is_linked = link_predicate(left, right)
        roots[right[is_linked]] = roots[left[is_linked]]
        is_unfinished = np.logical_or.reduceat(roots[pending] < 0, starts)
        pending = pending[np.repeat(is_unfinished, sizes) & (pending != pivots)]
    return roots


def _batch_by_tile(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    buffered, previous_tile = [], None
    for batch in record_batches:
        step = max(1, len(batch) * 2 * batches.CHUNK_BYTES // max(batch.nbytes, 1))
        for chunk in (
            batch[start : start + step] for start in range(0, len(batch), step)
        ):
            last_start = int(batches.run_starts(chunk["tile"].to_numpy())[-1])
            if last_start or buffered and chunk["tile"][0] != previous_tile:
                yield pa.concat_batches([*buffered, chunk[:last_start]])
                buffered = []
            buffered.append(chunk[last_start:])
            previous_tile = chunk["tile"][-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _build_spanning_forest(
    tiled: DataFrame, predicate_factory: LinkPredicateFactory
) -> DataFrame:
    """Return the ``(high, low)`` edges of a spanning forest over the documents in each ``tile``."""

    def emit_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_tile(record_batches):
            ids = batch["doc_id"].to_numpy()
            root_ids = ids[
                find_component_roots(batch["tile"].to_numpy(), predicate_factory(batch))
            ]
            yield pa.record_batch(
                [ids[ids != root_ids], root_ids[ids != root_ids]], ["high", "low"]
            )

    partitioned = tiled.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return partitioned.mapInArrow(emit_edges, "high long, low long")


def _count_blocks(members: DataFrame, block_weight: int, output_col: str) -> DataFrame:
    return members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias(output_col)
    )


def _assign_block(n_blocks_col: str, salt: Column) -> Column:
    return F.pmod(
        F.xxhash64("group", "doc_id", salt), F.coalesce(n_blocks_col, F.lit(1))
    )


def _remaining_tiles(
    members: DataFrame, star_edges: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that pair members outside a group's largest component with the whole group."""
    labelled = members.join(star_edges.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    largest_components = materialize(
        labelled.groupBy("group", "component").count().groupBy("group").agg(largest)
    )
    remaining = labelled.join(largest_components, "group").filter(
        F.col("component") != F.col("largest")
    )
    remaining_block_counts = materialize(
        _count_blocks(remaining, block_weight, "n_stray_blocks")
    )

    def replicate_blocks(side: DataFrame, own_axis: str, other_axis: str) -> DataFrame:
        other_blocks = F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        return side.join(remaining_block_counts, "group").select(
            "group",
            "doc_id",
            _assign_block(own_axis, F.lit(0)).alias(own_axis),
            other_blocks.alias(other_axis),
        )

    axes = ("n_blocks", "n_stray_blocks")
    replicated = replicate_blocks(labelled, *axes).unionByName(
        replicate_blocks(remaining, *reversed(axes))
    )
    return replicated.select(F.xxhash64("group", *axes).alias("tile"), "doc_id")


def find_components_within_groups(
    members: DataFrame,
    with_items: Callable[[DataFrame], DataFrame],
    predicate_factory: LinkPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Return ``(high, low)`` edges from each document to the lowest id in its connected component.

    ``members`` has columns ``(group, doc_id, weight)``, and a document may be in several groups.
    Two documents are linked if they share a group and satisfy the predicate that
    ``predicate_factory`` builds from the columns added by ``with_items``. A task holds at most
    about twice ``block_weight`` of any one group.
    """
    members = materialize(members)
    oversized = materialize(
        _count_blocks(members, block_weight, "n_blocks").filter("n_blocks > 1")
    )
    # Partition oversized groups with two different salts, so that components merge across blocks.
    salts = F.explode(F.sequence(F.lit(0), F.isnotnull("n_blocks").cast("int")))
    tiled = (
        members.join(oversized, "group", "left")
        .withColumn("cut", salts)
        .select(
            F.xxhash64("group", "cut", _assign_block("n_blocks", F.col("cut"))).alias(
                "tile"
            ),
            "doc_id",
        )
    )
    star_edges = contract_to_stars(
        _build_spanning_forest(with_items(tiled), predicate_factory)
    )
    if oversized.isEmpty():
        return star_edges
    tiled = _remaining_tiles(members.join(oversized, "group"), star_edges, block_weight)
    return contract_to_stars(
        star_edges.union(_build_spanning_forest(with_items(tiled), predicate_factory))
    )
