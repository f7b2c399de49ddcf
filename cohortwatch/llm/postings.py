"""Shuffle the shingles of a corpus into buckets for counting, at about eight bytes per shingle.

Each sender packs its postings into one row per hash range. The bucket count grows with the corpus, so writing
directly to every bucket would degrade to one row per posting. The shuffle therefore runs in stages: the first
partitions by coarse ranges, where postings from a group of senders are merged and repartitioned into finer ones.
This keeps rows well packed and buckets small at any scale. Small bucket counts need only a single stage.
"""

import math
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from cohortwatch.llm.arrays import build_batch, find_run_offsets
from cohortwatch.llm.frames import Batches

# Shingle hashes are delta-encoded: ``step`` is the difference from the previous hash.
POSTING_DTYPE = np.dtype([("step", "<u8"), ("circle", "<i8"), ("holders", "<u4")])


class ShuffleStage(NamedTuple):
    """A shuffle stage with ``teams`` sender groups and ``ranges`` hash ranges; each group has a bucket per range."""

    ranges: int
    teams: int


def plan_shuffle_stages(num_buckets: int, fan_out: int) -> list[ShuffleStage]:
    """Plan the fewest stages that end in one group of ``num_buckets`` ranges, at about ``fan_out`` buckets per sender."""
    num_stages = next(n for n in count(1) if fan_out**n >= num_buckets)
    range_counts = [
        round(num_buckets ** (stage_no / num_stages))
        for stage_no in range(1, num_stages + 1)
    ]
    return [
        ShuffleStage(num_ranges, math.ceil(num_buckets / num_ranges))
        for num_ranges in range_counts
    ]


def partition_postings(
    shingles: np.ndarray,
    postings: np.ndarray,
    shuffle_stage: ShuffleStage,
    sender_id: int,
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Partition sorted ``shingles`` into ``bucket, postings`` rows. Writes the hash deltas to ``postings`` in place."""
    range_ids = (shingles >> np.uint64(32)) * np.uint64(
        shuffle_stage.ranges
    ) >> np.uint64(32)
    offsets = find_run_offsets(range_ids)
    np.subtract(shingles[1:], shingles[:-1], out=postings["step"][1:])
    postings["step"][offsets[:-1]] = shingles[offsets[:-1]]
    return build_batch(
        schema,
        bucket=range_ids[offsets[:-1]]
        + np.uint64(sender_id % shuffle_stage.teams * shuffle_stage.ranges),
        postings=[
            _compress_postings(postings[start:end]) for start, end in pairwise(offsets)
        ],
    )


def receive(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a bucket's rows into ascending shingle hashes and their corresponding postings."""
    blocks = [
        _decompress_postings(compressed.as_py())
        for compressed in rows["postings"].drop_null()
    ] or [np.empty(0, POSTING_DTYPE)]
    shingles = np.concatenate([block["step"].cumsum() for block in blocks])
    postings = np.concatenate(blocks)
    del blocks
    postings = postings.take(shingles.argsort())
    shingles.sort()
    return shingles, postings


def relay(arrived: ShuffleStage, onward: ShuffleStage, rows: pa.Table) -> Batches:
    """Merge one bucket's postings and repartition them for the next stage. Rows without postings keep their bucket."""
    yield from rows.filter(rows["postings"].is_null()).to_batches()
    yield partition_postings(
        *receive(rows), onward, rows["bucket"][0].as_py() // arrived.ranges, rows.schema
    )


def _compress_postings(postings: np.ndarray) -> bytes:
    """Compress postings by byte plane, so that the high bytes of small values form long runs."""
    return zstandard.compress(
        postings.view(np.uint8).reshape(len(postings), -1).T.tobytes(), 1
    )


def _decompress_postings(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        POSTING_DTYPE.itemsize, -1
    )
    return byte_planes.T.copy().view(POSTING_DTYPE).ravel()
