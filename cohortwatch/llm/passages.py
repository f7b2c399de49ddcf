"""Count every word shingle in a corpus and compress each text's shingle set into a few shared passages.

Shingles that occur in only one text can never be part of an intersection, so only their count matters.
Shingles that occur in exactly the same texts are interchangeable, so they are merged into one *passage* weighted
by their count. A set of thousands of shingles usually reduces to a handful of passages, and the size of an
intersection is exactly the total weight of the common passages.

Tasks pre-aggregate one chunk of texts at a time. A *circle* is the group of texts in a chunk that contain a given
shingle, and only the shingle and its circle id are shuffled. A shingle that occurs in every text therefore costs
one posting per chunk, and no task ever builds its full list of texts.
"""

from collections.abc import Generator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    build_batch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    reduce_segments,
    find_run_offsets,
    splitmix64,
    slice_batches,
)
from cohortwatch.llm.frames import (
    Batches,
    select_ids_and_texts,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from cohortwatch.llm.postings import (
    POSTING_DTYPE,
    ShuffleStage,
    plan_shuffle_stages,
    receive,
    relay,
    partition_postings,
)
from cohortwatch.llm.words import hash_shingles
from cohortwatch.runtime import stage

# Per-text metadata rows are shuffled along with the postings, so that texts are shingled only once.
_TEXT_FIELDS = {
    "doc_id": pa.int64(),
    "digest": pa.binary(),
    "size": pa.int64(),
    "circles": pa.list_(pa.int64()),
}
_POSTING_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "postings": pa.binary(), **_TEXT_FIELDS}
)
_COUNT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("circle", "passage", "frequency", "weight")}
    | _TEXT_FIELDS
)


class ShingleSets(NamedTuple):
    """``texts`` has ``doc_id, digest, size`` per input row; equal sets have equal digests.

    ``sets`` has one row per distinct non-empty set, with its ``digest, size``, minimum ``id`` and ``shared``
    passages as ``frequency, passage, weight`` structs in ascending order of frequency.
    """

    texts: DataFrame
    sets: DataFrame


def build_shingle_sets(
    documents: DataFrame, shingle_words: int, chunk_bytes: int, fan_out: int
) -> ShingleSets:
    """Build the shingle sets of all texts. Each task processes about ``chunk_bytes`` of text at a time."""
    text_bytes = (
        documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0]
        or 0
    )
    num_buckets = max(
        4 * get_shuffle_partitions(documents.sparkSession), text_bytes // chunk_bytes
    )
    shuffle_stages = plan_shuffle_stages(num_buckets, fan_out)
    # Sort deterministically so that a retried task produces the same circles and circle ids.
    texts = select_ids_and_texts(documents).sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    postings = map_batches(
        texts,
        partial(_emit_shingle_postings, shingle_words, chunk_bytes, shuffle_stages[0]),
        _POSTING_SCHEMA,
    )
    for current_stage, next_stage in pairwise(shuffle_stages):
        postings = map_groups(
            postings,
            ["bucket"],
            partial(relay, current_stage, next_stage),
            _POSTING_SCHEMA,
        )
    counts = stage(map_groups(postings, ["bucket"], _count_bucket, _COUNT_SCHEMA))

    text_metadata = counts.dropna(subset="size")
    distinct_sets = (
        text_metadata.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("id"), F.min("circles").alias("circles"))
    )
    passages = counts.dropna(subset="passage").groupBy("circle", "frequency", "passage")
    passages = passages.agg(F.sum("weight").alias("weight"))
    set_passages = (
        distinct_sets.withColumn("circle", F.explode("circles"))
        .drop("circles")
        .join(passages, "circle", "left")
    )
    entry = F.when(
        F.col("passage").isNotNull(), F.struct("frequency", "passage", "weight")
    )
    sets = set_passages.groupBy("digest", "size", "id").agg(
        F.sort_array(F.collect_list(entry)).alias("shared")
    )
    return ShingleSets(text_metadata.select("doc_id", "digest", "size"), stage(sets))


def _emit_shingle_postings(
    shingle_words: int, chunk_bytes: int, leg: ShuffleStage, batches: Batches
) -> Batches:
    first_circle_id = TaskContext.get().partitionId() << 32
    for chunk in slice_batches(batches, max_bytes=chunk_bytes):
        first_circle_id += yield from _emit_chunk_postings(
            chunk, shingle_words, leg, first_circle_id
        )


def _emit_chunk_postings(
    chunk: pa.RecordBatch, shingle_words: int, leg: ShuffleStage, first_circle_id: int
) -> Generator[pa.RecordBatch, None, int]:
    """Yield a metadata row per text and a packed postings row per hash range. Return the number of circles."""
    digests, sets = _deduplicate_shingle_sets(chunk, shingle_words)
    shingles, postings, circle_ids = _group_shingles_by_membership(list(sets.values()))
    circles_by_digest = dict(zip(sets, circle_ids))
    routing_hashes = splitmix64(first_circle_id + np.arange(len(chunk)))
    yield build_batch(
        _POSTING_SCHEMA,
        bucket=routing_hashes % np.uint64(leg.ranges * leg.teams),
        doc_id=chunk["doc_id"],
        digest=digests,
        size=[len(sets[digest]) for digest in digests],
        circles=[circles_by_digest[digest] + first_circle_id for digest in digests],
    )
    postings["circle"] += first_circle_id
    yield partition_postings(
        shingles, postings, leg, int(routing_hashes[0]), _POSTING_SCHEMA
    )
    return max(int(ids[-1]) for ids in circle_ids) + 1


def _deduplicate_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[list[bytes], dict[bytes, np.ndarray]]:
    """Return the digest of each text's shingle set, and a mapping from digest to sorted shingles."""
    digests, sets = [], {}
    for batch_slice in slice_batches([batch]):
        hashes, offsets = hash_shingles(batch_slice["text"], shingle_words)
        for start, end in pairwise(offsets):
            sorted_hashes = np.sort(hashes[start:end])
            shingles = sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]
            digests.append(xxhash.xxh3_128_digest(shingles))
            sets[digests[-1]] = shingles
    return digests, sets


def _group_shingles_by_membership(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct shingles, one posting per shingle, and the circle ids of each set.

    Circle ``i`` contains only set ``i``. Circles with multiple sets are numbered from ``len(sets)``.
    """
    shingles = np.concatenate(sets)
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingle_set) for shingle_set in sets]
    )[shingles.argsort()]
    shingles.sort()
    run_offsets = find_run_offsets(shingles)
    shingles = shingles[run_offsets[:-1]]
    postings = np.empty(len(run_offsets) - 1, POSTING_DTYPE)
    postings["circle"], postings["holders"] = set_ids[run_offsets[:-1]], np.diff(
        run_offsets
    )

    shared_idx = np.flatnonzero(postings["holders"] > 1)
    sizes = postings["holders"][shared_idx].astype(np.int64)
    signatures = reduce_segments(
        np.add,
        splitmix64(set_ids[ranges(run_offsets[shared_idx], sizes)]),
        lengths_to_offsets(sizes),
    )
    _, first_idx, inverse_idx = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    postings["circle"][shared_idx] = len(sets) + inverse_idx

    sizes = sizes[first_idx]
    member_ids = np.concatenate(
        [
            np.arange(len(sets)),
            set_ids[ranges(run_offsets[shared_idx[first_idx]], sizes)],
        ]
    )
    circle_ids = np.concatenate(
        [
            np.arange(len(sets)),
            len(sets) + offsets_to_segment_ids(lengths_to_offsets(sizes)),
        ]
    )
    member_order = member_ids.argsort(kind="stable")
    return (
        shingles,
        postings,
        np.split(
            circle_ids[member_order], find_run_offsets(member_ids[member_order])[1:-1]
        ),
    )


def _count_bucket(rows: pa.Table) -> Batches:
    """Count corpus-wide shingle frequencies for one hash range and yield partial passage weights per circle."""
    text_metadata = rows.filter(rows["size"].is_valid())
    yield build_batch(
        _COUNT_SCHEMA, **{name: text_metadata[name] for name in _TEXT_FIELDS}
    )
    shingles, postings = receive(rows)
    run_offsets = find_run_offsets(shingles)
    frequency = reduce_segments(
        np.add, postings["holders"].astype(np.int64), run_offsets
    )
    shared_idx = np.flatnonzero(frequency > 1)
    lengths = np.diff(run_offsets)[shared_idx]
    circle_ids = postings["circle"][ranges(run_offsets[shared_idx], lengths)]
    del shingles, postings
    # A passage id is an order-independent hash of the circles that contain the passage.
    passage_ids = np.repeat(
        reduce_segments(
            np.add, splitmix64(circle_ids), lengths_to_offsets(lengths)
        ).view(np.int64),
        lengths,
    )

    order = np.lexsort([passage_ids, circle_ids])
    run_offsets = find_run_offsets(passage_ids[order], circle_ids[order])
    first_idx = order[run_offsets[:-1]]
    frequency = np.repeat(frequency[shared_idx], lengths)[first_idx]
    yield build_batch(
        _COUNT_SCHEMA,
        circle=circle_ids[first_idx],
        passage=passage_ids[first_idx],
        frequency=frequency,
        weight=np.diff(run_offsets),
    )
