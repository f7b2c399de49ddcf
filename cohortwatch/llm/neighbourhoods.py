"""Co-locate the candidates of a similarity join without enumerating candidate pairs.

An item belongs to many buckets, and similar items share most of theirs. Each bucket is assigned an anchor, and
buckets with the same anchor are merged into a neighbourhood. Any two items that share a bucket then share a
neighbourhood, but an item's payload is shuffled once per anchor rather than once per bucket. Neighbourhoods are
compared in tiles of bounded size, so very large ones are distributed across the cluster.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import find_run_offsets
from cohortwatch.llm.frames import Batches, map_batches
from cohortwatch.runtime import stage

TILE_KEY = ("anchor", "tile_row", "tile_column")
_PACKED_ROWS = 128


def find_anchors(entries: DataFrame) -> DataFrame:
    """Return the distinct ``item, anchor`` pairs for a DataFrame of ``item, bucket, members, leader``.

    An item represents ``members`` rows. A bucket's anchor is its minimum ``leader``; buckets with a single
    member have no anchor.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("leader").alias("anchor"), F.sum("members").alias("total")
    )
    anchors = stage(buckets.filter(F.col("total") > 1).drop("total"))
    return entries.join(anchors, "bucket").select("item", "anchor").distinct()


def deal_tiles(members: DataFrame, is_probe: Column, load: Column) -> DataFrame:
    """Replicate ``anchor, id, ...`` rows across tiles, pairing each probe row once with every row of its anchor.

    ``load`` is the fraction of a tile's side that a row occupies. A pair is compared in the tile where the probe
    row is marked ``left`` and the other ``right``. ``tile_columns`` is 1 if the neighbourhood fits in one tile.
    """
    members = members.withColumns({"probing": is_probe, "load": load})
    grid_sizes = members.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(F.col("probing"), F.col("load")))).alias("tile_rows"),
        F.ceil(F.sum("load")).alias("tile_columns"),
    )
    assigned_row = F.when(F.col("probing"), F.pmod(F.xxhash64("id"), "tile_rows"))
    assigned_column = F.pmod(F.xxhash64("id"), "tile_columns")
    all_columns = F.sequence(F.lit(0), F.col("tile_columns") - 1)
    return (
        members.join(stage(grid_sizes.dropna()), "anchor")
        .withColumn("tile_row", F.explode(F.sequence(F.lit(0), F.col("tile_rows") - 1)))
        .withColumn("left", assigned_row.eqNullSafe(F.col("tile_row")))
        .withColumn(
            "tile_column",
            F.explode(
                F.when(F.col("left"), all_columns).otherwise(F.array(assigned_column))
            ),
        )
        .withColumn("right", F.col("tile_column") == assigned_column)
        .drop("probing", "load", "tile_rows")
    )


def map_packed_tiles(
    tiles: DataFrame, func: Callable[[pa.Table], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles are tiny, so per-tile call overhead would dominate."""

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch]).combine_chunks()
            tile_starts = find_tile_offsets(table)[:-1]
            split_offsets = tile_starts[
                find_run_offsets(tile_starts // _PACKED_ROWS)[:-1]
            ]
            for start, end in pairwise(split_offsets):
                yield from func(table.slice(start, end - start))
            pending = table.slice(split_offsets[-1]).to_batches()
        if pending:
            yield from func(pa.Table.from_batches(pending))

    return map_batches(
        tiles.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY),
        process_partition,
        schema,
    )


def find_tile_offsets(table: pa.Table) -> np.ndarray:
    """Return the start offset of each tile in ``table``, followed by the end offset of the last one."""
    return find_run_offsets(*(table[name].to_numpy() for name in TILE_KEY))
