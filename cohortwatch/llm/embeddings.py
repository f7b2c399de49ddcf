"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004) and exact cosine checks.

On the unit sphere, a cosine threshold is equivalent to a distance threshold. Each hash table quantises several
Gaussian projections of the normalised vectors, and vectors that match on all of them share a bucket. Only ids
and bucket keys are shuffled per table; a full vector is sent only to buckets where it collides with another.

Vectors within half the threshold angle of a common bucket member form a *clique*: by the triangle inequality,
every pair of them is linked. Their links are counted without pairwise verification, so a large cluster of
near-duplicates is processed in linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import build_batch, offsets_to_segment_ids, flatten_lists
from cohortwatch.llm.buckets import assign_bucket_anchors
from cohortwatch.llm.components import connected_components
from cohortwatch.llm.frames import Batches, cast_id_to_long
from cohortwatch.llm.neighbourhoods import (
    deal_tiles,
    map_packed_tiles,
    find_tile_offsets,
)
from cohortwatch.runtime import stage

# Quantisation cell width, as a multiple of the maximum distance between linked vectors.
CELL_WIDTH = 4.0
_KEYS_AT_ONCE = 1 << 20
_PROJECTIONS_AT_ONCE = 1 << 17

_KEY_TYPE = pa.struct({"high": pa.int64(), "low": pa.int64()})
_LINK_SCHEMA = pa.schema(
    {"key": _KEY_TYPE, "id": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


@dataclass(frozen=True)
class CosineJoin:
    """Settings for a similarity join that links pairs with a cosine of at least ``threshold``.

    A pair at the threshold is found with probability ``recall``, and closer pairs with higher probability. The
    hash tables are sized for about ``strangers`` false-positive collisions per vector, assuming that unrelated
    vectors have a cosine of ``unrelated_cosine``; increase it for anisotropic embeddings. That setting and
    ``tile_rows``, the side length of a verification tile, affect the cost but not the recall guarantee.
    """

    threshold: float = 0.95
    recall: float = 0.995
    strangers: float = 2.0
    unrelated_cosine: float = 0.0
    tile_rows: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            -1 <= self.unrelated_cosine < self.threshold < 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "need unrelated_cosine < threshold < 1, and a recall between 0 and 1"
            )

    @property
    def cell(self) -> float:
        """The width of a quantisation cell."""
        return CELL_WIDTH * math.sqrt(2 - 2 * self.threshold)

    def agreement(self, cosine: float) -> float:
        """Return the probability that two unit vectors with this cosine collide on one quantised projection."""
        ratio = self.cell / math.sqrt(2 - 2 * cosine)
        return (
            math.erf(ratio / math.sqrt(2))
            + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
        )

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of tables and projections per table that meet the recall and false-positive targets."""
        p_near = self.agreement(self.threshold)
        p_far = self.agreement(self.unrelated_cosine)
        layouts = (
            (math.ceil(math.log1p(-self.recall) / math.log1p(-(p_near**k))), k)
            for k in count(1)
        )
        return next(
            (tables, k)
            for tables, k in layouts
            if tables * n_vectors * p_far**k <= self.strangers
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, join: CosineJoin = CosineJoin()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum id in the connected
    component, and ``kept`` marks the rows with that id. Cosines are verified in double precision, and the
    threshold is inclusive. Identical vectors, including duplicate rows, are hashed once and always linked.

    A vector that is null, empty, zero or has a null or non-finite element is never linked. A row with a null id
    is never linked and always kept. Vectors of different dimensions are never linked. Rows that share an id are
    a single graph node. Other columns are ignored, and empty input returns an empty result.
    """
    hashed = _with_vector_hashes(embeddings)
    distinct_vectors = stage(
        hashed.dropna(subset="key")
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    candidates = _with_cliques(_with_anchors(distinct_vectors, join), join.threshold)
    tiles = deal_tiles(
        _explode_anchors(candidates), ~F.col("settled"), F.lit(1 / join.tile_rows)
    )
    verified_links = map_packed_tiles(
        tiles, partial(_verify_tile_pairs, join.threshold), _LINK_SCHEMA
    )
    links = stage(verified_links.unionByName(_links_within_cliques(candidates)))

    link_counts = distinct_vectors.join(
        links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    rows = hashed.join(stage(link_counts.drop("vector")), "key", "left")
    rows = stage(rows.select("vec_id", "id", n_links.alias("n_links")))
    components = connected_components(
        links.select("id", "root").union(rows.select("vec_id", "id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(components, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id",
        "n_links",
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_vector_hashes(embeddings: DataFrame) -> DataFrame:
    """Add ``key``, a 128-bit hash of the vector, or null if the id is null or the vector is invalid."""
    df = embeddings.select(
        cast_id_to_long("vec_id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    key = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    return df.withColumn("key", F.when(is_valid, key))


def _with_anchors(distinct_vectors: DataFrame, join: CosineJoin) -> DataFrame:
    """Return the vectors that share a bucket with another, with their bucket anchors in ``all``.

    ``centre`` is the most frequent anchor, or null if each occurs only once, as is typical of chance collisions.
    """
    n_vectors = distinct_vectors.count()
    tables, projections = join.layout(n_vectors)
    hash_fn = partial(_hash_vectors, join, tables, projections)
    assignments = assign_bucket_anchors(
        distinct_vectors.select("id", "vector"), hash_fn, n_vectors * tables
    )
    counts = assignments.groupBy(F.col("item").alias("id"), "anchor").agg(
        F.count("*").alias("times")
    )
    centre = F.when(F.max("times") > 1, _weighted_mode("anchor"))
    anchors = counts.groupBy("id").agg(
        F.sort_array(F.collect_list("anchor")).alias("all"), centre.alias("centre")
    )
    return stage(distinct_vectors.join(anchors, "id"))


def _with_cliques(candidates: DataFrame, threshold: float) -> DataFrame:
    """Replace ``centre`` with ``clique``, null unless the vector is within half the threshold angle of its centre."""
    with_centre = candidates.dropna(subset="centre")
    centres = with_centre.filter(F.array_contains("all", F.col("id"))).groupBy(
        F.col("id").alias("centre")
    )
    paired = with_centre.join(
        stage(centres.agg(F.min("vector").alias("middle"))), "centre", "left"
    )
    same_dim = F.size("middle") == F.size("vector")
    cosine = _cosine_similarity(
        F.col("vector"), F.when(same_dim, F.col("middle")).otherwise(F.col("vector"))
    )
    # The margin sends borderline pairs, which rounding error could affect, to exact verification.
    in_clique = same_dim & (cosine >= math.sqrt((1 + threshold) / 2) + 1e-9)
    assigned = stage(
        paired.withColumn("clique", F.when(in_clique, F.col("centre"))).drop("middle")
    )
    return assigned.unionByName(
        candidates.filter(F.isnull("centre")), allowMissingColumns=True
    ).drop("centre")


def _explode_anchors(candidates: DataFrame) -> DataFrame:
    """Return one row per vector and anchor.

    Members of the anchor's largest clique are marked ``settled``, as they need no comparison with each other.
    """
    exploded = candidates.select("*", F.posexplode("all").alias("place", "anchor"))
    exploded = exploded.withColumn("earlier", F.slice("all", 1, F.col("place"))).drop(
        "all", "place"
    )
    members = exploded.filter(F.isnotnull("clique"))
    clique_sizes = members.groupBy("anchor", "clique").agg(F.count("*").alias("times"))
    largest = stage(
        clique_sizes.groupBy("anchor").agg(_weighted_mode("clique").alias("largest"))
    )
    members = (
        members.join(largest, "anchor")
        .withColumn("settled", F.col("clique") == F.col("largest"))
        .drop("largest")
    )
    return members.unionByName(
        exploded.filter(F.isnull("clique")).withColumn("settled", F.lit(False))
    )


def _links_within_cliques(candidates: DataFrame) -> DataFrame:
    members = candidates.filter(F.isnotnull("clique"))
    clique_sizes = stage(members.groupBy("clique").agg(F.sum("copies").alias("rows")))
    links = F.col("rows") - F.col("copies")
    return members.join(clique_sizes, "clique").select(
        "key", "id", F.col("clique").alias("root"), links.alias("links")
    )


def _weighted_mode(column: str) -> Column:
    """Return the value with the highest ``times`` in each group, breaking ties by smallest value."""
    return F.min_by(column, F.struct(-F.col("times"), column))


def _cosine_similarity(left_col: Column, right_col: Column) -> Column:
    """Return the cosine similarity of two valid vectors of the same dimension."""

    @F.arrow_udf("double")
    def compute_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
        cosines = np.empty(len(left))
        for (rows, left_vectors), (_, right_vectors) in zip(
            _normalise_vectors(left), _normalise_vectors(right)
        ):
            cosines[rows] = (left_vectors * right_vectors).sum(axis=1)
        return pa.array(cosines)

    return compute_cosines(left_col, right_col)


def _normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised matrix."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        matrix = (
            values[np.repeat(lengths == length, lengths)]
            .reshape(-1, length)
            .astype(np.float64)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield np.flatnonzero(lengths == length), matrix / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )


def _hash_vectors(
    join: CosineJoin, tables: int, projections: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of vector ids with their bucket keys, one key per hash table."""
    ids = batch["id"].to_numpy()
    chunk_size = max(1, _KEYS_AT_ONCE // tables)
    for rows, unit_vectors in _normalise_vectors(batch["vector"]):
        rng = np.random.default_rng([join.seed, unit_vectors.shape[1]])
        directions = (
            rng.standard_normal((unit_vectors.shape[1], tables * projections))
            / join.cell
        )
        shifts = rng.random(tables * projections)
        coefficients = rng.integers(2**63, size=(tables, projections + 1))
        for start in range(0, len(rows), chunk_size):
            chunk = unit_vectors[start : start + chunk_size]
            keys = []
            for part in np.array_split(
                chunk, len(chunk) * tables * projections // _PROJECTIONS_AT_ONCE + 1
            ):
                cells = (
                    np.floor(part @ directions + shifts)
                    .astype(np.int64)
                    .reshape(-1, tables, projections)
                )
                keys.append(
                    np.einsum("vtp,tp->vt", cells, coefficients[:, 1:])
                    + coefficients[:, 0]
                )
            yield ids[rows[start : start + chunk_size]], np.concatenate(keys)


def _verify_tile_pairs(threshold: float, tiles: pa.Table) -> Batches:
    """Verify candidate pairs and yield each linked vector's count of newly linked rows and minimum reachable id."""
    is_left = tiles["left"].to_numpy()
    is_right = tiles["right"].to_numpy()
    tile_ids = offsets_to_segment_ids(find_tile_offsets(tiles))
    copies = tiles["copies"].to_numpy()
    clique_ids = tiles["clique"].fill_null(0).to_numpy()
    no_clique = tiles["clique"].is_null().to_numpy()
    for rows, unit_vectors in _normalise_vectors(tiles["vector"]):
        left, right = np.nonzero(
            unit_vectors[is_left[rows]] @ unit_vectors[is_right[rows]].T >= threshold
        )
        left = rows[is_left[rows]][left]
        right = rows[is_right[rows]][right]
        no_shared_clique = (
            no_clique[left] | no_clique[right] | (clique_ids[left] != clique_ids[right])
        )
        is_valid_pair = (
            (left != right) & (tile_ids[left] == tile_ids[right]) & no_shared_clique
        )
        left = left[is_valid_pair]
        right = right[is_valid_pair]
        if not len(left):
            continue
        is_new = ~_shares_smaller_anchor(tiles["earlier"], left, right)
        links = np.zeros(len(tiles), np.int64)
        np.add.at(links, left, copies[right] * is_new)
        # A vector marked "settled" never appears on the left, so count the link for both sides here.
        np.add.at(
            links, right, copies[left] * (is_new & tiles["settled"].to_numpy()[right])
        )
        ids = tiles["id"].to_numpy()
        roots = ids.copy()
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, left, roots[right])
            np.minimum.at(roots, right, roots[left])
        emit = np.flatnonzero((links > 0) | (roots != ids))
        yield build_batch(
            _LINK_SCHEMA,
            key=tiles["key"].take(emit),
            id=ids[emit],
            root=roots[emit],
            links=links[emit],
        )


def _shares_smaller_anchor(
    smaller_anchors: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair shares a smaller anchor. A link is counted only under its smallest shared anchor."""
    anchors, offsets = flatten_lists(smaller_anchors)
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    incidence = np.zeros((len(smaller_anchors), (counts > 1).sum()), np.float32)
    incidence[
        offsets_to_segment_ids(offsets)[is_shared],
        (np.cumsum(counts > 1) - 1)[inverse[is_shared]],
    ] = 1
    return (incidence @ incidence.T)[left, right] > 0
