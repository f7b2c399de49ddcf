"""Exact Jaccard self-join of word-shingle sets, implemented as a grouped prefix join (Bouros et al., 2012).

Shingles are ordered by corpus frequency. Two sets can be similar only if their prefixes in that order overlap.
Sets with the same size and prefix are grouped. Size and positional filters are applied to pairs of groups, and
only the pairs that pass are expanded to their members and verified.

Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than the
shingle size produces one shingle. Null, empty and blank texts produce empty sets and never match. Rows with a
null id never match either. Rows that share an id count as one document, which can match on any of its texts.
The threshold is inclusive. Other columns are ignored, and empty input produces an empty result. Comparing
shingles by their 64-bit hashes is the only approximation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    build_batch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    reduce_segments,
    flatten_lists,
)
from cohortwatch.llm.components import connected_components
from cohortwatch.llm.frames import Batches, cast_id_to_long, map_groups
from cohortwatch.llm.neighbourhoods import TILE_KEY, deal_tiles, find_anchors
from cohortwatch.llm.passages import ShingleSets, build_shingle_sets
from cohortwatch.runtime import stage

# Maximum number of passages on each side of a tile, regardless of the number of sets.
TILE_PASSAGES = 500_000

_ROOT_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "id": pa.int64(), "root": pa.int64(), "loose": pa.bool_()}
)
_PAIR_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Join configuration: sets of ``shingle_words``-word shingles match if their similarity is at least ``threshold``.

    The other settings only affect performance. A task shingles or counts ``chunk_bytes`` of text at a time, using
    about 15 times that much memory. It writes to at most ``fan_out`` buckets, so by default shingles are shuffled
    once for up to 128 GiB of text and twice for up to 2 PiB. A tile has ``tile_rows`` sets on each side.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_bytes: int = 8 << 20
    tile_rows: int = 256
    fan_out: int = 1 << 14

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles take a word or more, and the threshold lies in (0, 1]"
            )
        if min(self.chunk_bytes, self.tile_rows) < 1 or self.fan_out < 2:
            raise ValueError(
                "chunks and tiles must hold something, and the fan-out is at least 2"
            )

    def reaches(
        self, numerator: Column | np.ndarray, denominator: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether ``numerator / denominator`` is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator


def find_similarity_components(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component with its minimum id.

    Pairs that are already connected are not verified. A large neighbourhood is first split into tiles that each
    contain its anchor. Only sets still disconnected from the anchor are then compared with all the others.
    Large clusters of near-duplicates therefore take linear time, and no edge that affects connectivity is missed.
    """
    texts, sets = _shingle_documents(documents, join)
    members = _find_candidate_neighbours(sets, join)
    anchor_tiles = deal_tiles(
        members, F.col("id") == F.col("anchor"), _estimate_tile_load(join)
    )
    anchor_tiles = anchor_tiles.withColumns({"left": F.lit(True), "right": F.lit(True)})
    first_pass_roots = stage(
        map_groups(
            anchor_tiles, TILE_KEY, partial(_find_tile_components, join), _ROOT_SCHEMA
        )
    )
    flagged_members = members.join(
        first_pass_roots.filter("loose").select("anchor", "id", "loose"),
        ["anchor", "id"],
        "left",
    )
    remaining_tiles = deal_tiles(
        flagged_members, F.col("loose").isNotNull(), _estimate_tile_load(join)
    )
    second_pass_roots = map_groups(
        remaining_tiles, TILE_KEY, partial(_find_tile_components, join), _ROOT_SCHEMA
    )

    components = connected_components(
        first_pass_roots.union(second_pass_roots)
        .select("id", "root")
        .union(stage(_find_duplicate_sets(texts, sets)))
    )
    return texts.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id, other_id, similarity`` for each matching pair of distinct sets, with ``other_id < doc_id``.

    Each set is represented by its minimum id. Other documents with that set are paired only with the representative.
    """
    texts, sets = _shingle_documents(documents, join)
    tiles = deal_tiles(
        _find_candidate_neighbours(sets, join), F.lit(True), _estimate_tile_load(join)
    )
    pairs = map_groups(tiles, TILE_KEY, partial(_find_tile_pairs, join), _PAIR_SCHEMA)
    return pairs.union(
        _find_duplicate_sets(texts, sets).withColumn("similarity", F.lit(1.0))
    ).distinct()


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate ``documents``, keeping all columns of the rows whose id is null or the minimum in its component."""
    components = find_similarity_components(documents, join)
    duplicate_ids = stage(
        components.filter(F.col("component_id") < F.col("doc_id")).select("doc_id")
    )
    packed_rows = documents.select(F.struct("*").alias("row"), cast_id_to_long())
    return packed_rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _shingle_documents(documents: DataFrame, join: JaccardJoin) -> ShingleSets:
    return build_shingle_sets(
        documents, join.shingle_words, join.chunk_bytes, join.fan_out
    )


def _find_duplicate_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each document that has a duplicate shingle set with the smaller id representing that set."""
    return (
        texts.join(sets, "digest")
        .select("doc_id", "id")
        .filter(F.col("doc_id") > F.col("id"))
    )


def _estimate_tile_load(join: JaccardJoin) -> Column:
    return F.greatest(F.lit(1 / join.tile_rows), F.size("passages") / TILE_PASSAGES)


def _find_candidate_neighbours(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Group the sets, find groups with overlapping prefixes, and return their members keyed by anchor."""

    def extend_prefix(acc: Column, entry: Column) -> Column:
        in_prefix = join.reaches(acc["rest"], F.col("size")).cast("int")
        return F.struct(
            (acc["rest"] - entry["weight"]).alias("rest"),
            (acc["n"] + in_prefix).alias("n"),
        )

    # Shingles unique to a set sort first. In most sets they fill the whole prefix, so those sets can be pruned.
    shared_count = F.aggregate(
        "shared.weight", F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    candidate_sets = sets.withColumn("in_common", shared_count).filter(
        join.reaches(F.col("in_common"), F.col("size"))
    )
    initial_state = F.struct(F.col("in_common").alias("rest"), F.lit(0).alias("n"))
    prefix = F.slice(
        "shared.passage", 1, F.aggregate("shared", initial_state, extend_prefix)["n"]
    )
    keyed_sets = candidate_sets.withColumn("prefix", prefix).withColumn(
        "item", F.xxhash64("size", "in_common", "prefix")
    )

    # Prefer the set with the most frequent shingles as the anchor, since it is most likely to be the original.
    frequency_score = F.aggregate(
        "shared",
        F.lit(0.0),
        lambda acc, entry: acc + entry.weight * F.log(entry.frequency),
    )
    representative = F.min(
        F.struct((-frequency_score / F.col("size")).alias("rarity"), "id")
    ).alias("leader")
    groups = keyed_sets.groupBy("item", "prefix").agg(
        representative, F.count("*").alias("members")
    )
    anchors = find_anchors(
        groups.select("item", "leader", "members", F.explode("prefix").alias("bucket"))
    )
    members = keyed_sets.join(anchors, "item").select(
        F.col("anchor.id").alias("anchor"),
        F.col("item").alias("group"),
        "id",
        "size",
        F.col("shared.passage").alias("passages"),
        F.col("shared.weight").alias("weights"),
    )
    return stage(members)


class _Tile:
    """The shingle sets in one tile, stored as flat arrays with one entry per (set, passage) pair."""

    def __init__(self, rows: pa.Table, join: JaccardJoin):
        self.join = join
        self.ids, self.sizes, self.left, self.right = (
            rows[c].to_numpy() for c in ("id", "size", "left", "right")
        )
        passages, self.bounds = flatten_lists(rows["passages"])
        self.weights, _ = flatten_lists(rows["weights"])
        unique_passages, self.slots = np.unique(
            passages + self.weights, return_inverse=True
        )
        self.marks = np.zeros(len(unique_passages), np.int64)
        _, self.leaders, self.groups = np.unique(
            rows["group"].to_numpy(), return_index=True, return_inverse=True
        )

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left set's index with a mask of the right sets that pass the group-level filters."""
        set_indices = offsets_to_segment_ids(self.bounds)
        cumulative_weights = lengths_to_offsets(self.weights)
        suffix_sizes = (
            cumulative_weights[self.bounds[1:]][set_indices] - cumulative_weights[:-1]
        )
        is_indexed = (
            self.leaders[self.groups[set_indices]] == set_indices
        ) & self.join.reaches(suffix_sizes, self.sizes[set_indices])
        slots = self.slots[is_indexed]
        suffix_sizes = suffix_sizes[is_indexed]
        set_indices = set_indices[is_indexed]
        groups = self.groups[set_indices]
        sizes = self.sizes[set_indices]
        for group in np.unique(self.groups[self.left]):
            # Positional filter: the overlap is at most the shorter suffix starting at the first common passage.
            in_group = groups == group
            max_overlap = np.minimum(
                self._look_up(slots[in_group], suffix_sizes[in_group], slots),
                suffix_sizes,
            )
            is_candidate_group = np.zeros(len(self.leaders), bool)
            is_candidate_group[
                groups[
                    self.join.reaches(
                        max_overlap,
                        self.sizes[self.leaders[group]] + sizes - max_overlap,
                    )
                ]
            ] = True
            for row in np.flatnonzero(self.left & (self.groups == group)):
                yield row, is_candidate_group[self.groups] & self.right

    def verify(
        self, row: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of the candidate sets that match set ``row``."""
        candidates = np.flatnonzero(candidate_mask)
        if not len(candidates):
            return candidates, np.empty(0)
        row_slice = slice(*self.bounds[row : row + 2])
        lengths = self.bounds[candidates + 1] - self.bounds[candidates]
        matched_weights = self._look_up(
            self.slots[row_slice],
            self.weights[row_slice],
            self.slots[ranges(self.bounds[candidates], lengths)],
        )
        intersection = reduce_segments(
            np.add, matched_weights, lengths_to_offsets(lengths)
        )
        union = self.sizes[row] + self.sizes[candidates] - intersection
        is_match = self.join.reaches(intersection, union)
        return candidates[is_match], (intersection / union)[is_match]

    def _look_up(
        self, slots: np.ndarray, values: np.ndarray, query_slots: np.ndarray
    ) -> np.ndarray:
        self.marks[slots] = values
        result = self.marks[query_slots]
        self.marks[slots] = 0
        return result


def _find_tile_components(join: JaccardJoin, rows: pa.Table) -> Batches:
    """Find each set's minimum connected id within the tile, and flag sets that need cross-tile comparison."""
    tile = _Tile(rows, join)
    roots = tile.ids.copy()
    unvisited = np.ones(len(rows), bool)
    for row, candidate_mask in tile.candidates():
        matches, _ = tile.verify(
            row, candidate_mask & (roots != roots[row]) & (unvisited | ~tile.right[row])
        )
        unvisited[row] = False
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    anchors = rows["anchor"].to_numpy()
    is_unresolved = (rows["tile_columns"].to_numpy() > 1) & ~np.isin(
        roots, roots[tile.ids == anchors]
    )
    output_mask = is_unresolved | (roots != tile.ids)
    yield build_batch(
        _ROOT_SCHEMA,
        anchor=anchors[output_mask],
        id=tile.ids[output_mask],
        root=roots[output_mask],
        loose=is_unresolved[output_mask],
    )


def _find_tile_pairs(join: JaccardJoin, rows: pa.Table) -> Batches:
    tile = _Tile(rows, join)
    for row, candidate_mask in tile.candidates():
        matches, similarity = tile.verify(
            row, candidate_mask & (tile.ids < tile.ids[row])
        )
        doc_ids = np.full(len(matches), tile.ids[row])
        yield build_batch(
            _PAIR_SCHEMA,
            doc_id=doc_ids,
            other_id=tile.ids[matches],
            similarity=similarity,
        )
