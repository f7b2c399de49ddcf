"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions.

Each document has an expected copy count of ``target / source size``. Within a source, the cumulative sum of
these counts plus one random offset assigns each document an interval, and the document is sampled once for
each integer that its interval crosses. Documents are sorted by size, so long and short ones are sampled at the
same rate and a source misses its target by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.frames import join_decisions, cast_id_to_long
from cohortwatch.runtime import stage

# Expected copy counts are fixed-point integers, so their sums do not depend on the order of addition.
FRACTION_BITS = 22
# Documents with the same source and size are salted at two levels, with this many salts per level.
NUM_SALTS = 64


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: ``budget`` times the corpus word count is allocated to sources in proportion to ``weights``.

    ``weights`` maps a source (or ``None``) to its weight, and omitted sources get weight 0. A sequence is
    instead cycled over the sources in code point order, nulls last. Each source is capped at ``max_repeats``
    times its size, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row of ``documents``.

    ``size`` is the word count of the full text, split on ASCII whitespace. Null, empty and blank texts have size
    0 and are never sampled. Null sources and ids are treated as ordinary values. Documents of equal size are
    ordered by a seeded hash, so results do not depend on input order or partitioning. Rows with the same id,
    source and text all count, and are sampled together. Other columns are ignored; empty input gives an empty plan.
    """
    exploded = _sample_copy_counts(documents, config).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``documents`` by its copy count from ``plan_mix``, preserving all columns."""
    planned = join_decisions(
        documents,
        _sample_copy_counts(documents, config).select("doc_id", "content", "copies"),
        _content_hash(),
    )
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def with_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_no`` and the ``target`` word count to a DataFrame with one ``source_size`` per ``source``.

    Redistribution uses closed-form water-filling. Sources saturate in order of capacity per unit weight. Each
    source gives a candidate level, the remaining budget divided by the remaining weight, assuming that all
    earlier sources are saturated. The maximum candidate is the true level.
    """
    global_window = Window.partitionBy(F.lit(0))
    numbered = source_sizes.withColumn(
        "source_no",
        F.row_number().over(global_window.orderBy(F.asc_nulls_last("source"))),
    )
    weight = _source_weight(config)
    capacity = F.col("source_size") * config.max_repeats
    saturation_window = global_window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    allocated = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(config.budget) - allocated
    )
    levels = numbered.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight))
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return levels.withColumn(
        "target", F.least(capacity.cast("double"), level * weight)
    ).drop("level")


def _source_weight(config: MixConfig) -> Column:
    if not isinstance(config.weights, Mapping):
        return F.lit([float(weight) for weight in config.weights])[
            (F.col("source_no") - 1) % len(config.weights)
        ]
    named_weights = {
        source: float(weight)
        for source, weight in config.weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    ).cast("map<string,double>")
    mapped_weight = F.coalesce(F.try_element_at(lookup, F.col("source")), F.lit(0.0))
    return F.when(
        F.col("source").isNull(), float(config.weights.get(None, 0))
    ).otherwise(mapped_weight)


def _content_hash() -> Column:
    return F.xxhash64(
        F.col("source").cast("string"), F.lit(0), F.col("text").cast("string")
    )


def _sample_copy_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each distinct row's sampled ``copies`` and its input count, ``rows``. Texts are scanned once."""
    word_count = F.regexp_count(
        F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")
    )
    doc_sizes = documents.select(
        cast_id_to_long(),
        _content_hash().alias("content"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(word_count, F.lit(0)).cast("long").alias("size"),
    )
    distinct_docs = stage(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    # Materialising the targets gives Spark their size, so it broadcasts them only if they are small.
    targets = stage(
        with_source_targets(source_sizes, config).withColumnRenamed(
            "source", "targeted"
        )
    )

    scale = 1 << FRACTION_BITS
    sampling_rate = F.when(
        F.col("size") > 0, F.try_divide("target", "source_size")
    ).otherwise(0.0)
    row_hash = F.xxhash64(F.lit(config.seed), "doc_id", "content")
    salted = distinct_docs.join(
        targets, F.col("source").eqNullSafe(F.col("targeted"))
    ).withColumns(
        {
            "expected": F.round(sampling_rate * scale).cast("long"),
            "salt": F.pmod(row_hash, F.lit(NUM_SALTS)),
            "finer_salt": F.pmod(row_hash, F.lit(NUM_SALTS * NUM_SALTS)),
            "tie": F.struct(row_hash.alias("lot"), "doc_id", "content"),
        }
    )
    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(config.seed), "source"), F.lit(scale)
    )
    copy_count = F.shiftright(start + F.col("expected"), FRACTION_BITS) - F.shiftright(
        start, FRACTION_BITS
    )
    prefix_sums = _with_prefix_sum(
        salted, ["source_no", "size", "salt", "finer_salt", "tie"]
    )
    return prefix_sums.withColumn("copies", copy_count.cast("int"))


def _with_prefix_sum(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``expected`` within each value of the first of ``sort_cols``.

    The window is partitioned by all but the last column. Each partition's offset is computed recursively from
    the partition totals, so no task has to process all documents of a source.
    """
    *partition_cols, order_col = sort_cols
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumn(
        "before", F.sum("expected").over(running_window) - F.col("expected")
    )
    if len(partition_cols) == 1:
        return local_sums
    totals = df.groupBy(*partition_cols).agg(F.sum("expected").alias("expected"))
    offsets = _with_prefix_sum(totals, partition_cols).select(
        *partition_cols, F.col("before").alias("earlier")
    )
    return (
        local_sums.join(offsets, partition_cols)
        .withColumn("before", F.col("before") + F.col("earlier"))
        .drop("earlier")
    )
