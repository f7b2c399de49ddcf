"""Random forests for the main risk model and for ranking an indicator's predictors by importance."""

import math
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortwatch.errors import InputError
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.ml.dataset import SEED, class_counts
from cohortwatch.ml.examples import TARGET
from cohortwatch.ml.growing import SplitRules, grow_trees
from cohortwatch.ml.preparation import FEATURES_COLUMN, Preprocessor
from cohortwatch.ml.trees import Bins, LeafFinder, Tree
from cohortwatch.runtime import run_concurrently, ensure_min_partitions
from cohortwatch.schema import (
    CATEGORICAL_FEATURES,
    INT,
    KEY,
    LABEL,
    NUMBER,
    NUMERIC_FEATURES,
    SCORE,
    TEXT,
    build_schema,
)
from cohortwatch.sources.store import Table

# Score this many batches together so each tree is loaded into the CPU cache once per group.
_BATCHES_PER_VOTE = 3

_TREE_SCHEMA = build_schema(
    input=ArrayType(INT),
    cut=ArrayType(INT),
    left=ArrayType(INT),
    value=ArrayType(NUMBER),
    depth=INT,
    tree=INT,
)
_THRESHOLD_SCHEMA = build_schema(position=INT, cut=NUMBER)
_IMPORTANCE_SCHEMA = build_schema(position=INT, importancia=NUMBER)


class ForestSettings(NamedTuple):
    """Random forest hyperparameters. Each extra level of depth adds a pass over the data and doubles the model size.

    The default depth and bin count are where the risk model's hold-out AUC plateaus, and apply at any data size.
    ``pass_megabytes`` limits the split statistics a task accumulates per pass; higher values mean fewer tasks.
    ``trees_per_part`` is the maximum number of trees stored in one table.
    """

    trees: int = 500
    max_depth: int = 12
    min_rows_per_leaf: int = 2
    bins: int = 128
    seed: int = SEED
    trees_per_part: int = 64
    pass_megabytes: int = 64


RISK_FOREST = ForestSettings()
REGRESSION_FOREST = ForestSettings(trees=300, min_rows_per_leaf=1, trees_per_part=38)


@dataclass(frozen=True)
class ForestPart:
    """A subset of a forest's trees, stored as one table."""

    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match MLlib's ensemble API."""
        return len(self.trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree to ``path``."""
        columns = [*map(list, zip(*self.trees)), list(range(len(self.trees)))]
        Table(spark, path).replace(
            spark.createDataFrame(pa.table(columns, _TREE_SCHEMA.names), _TREE_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a part written by ``save``."""
        *node_columns, depths, _ = (
            Table(spark, path, _TREE_SCHEMA).read().toArrow().sort_by("tree").columns
        )
        arrays = [
            [entry.values.to_numpy() for entry in column] for column in node_columns
        ]
        return cls(list(map(Tree, *arrays, depths.to_pylist())))


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its preprocessor. Trees are weighted equally across all parts."""

    preparation: Preprocessor
    bins: Bins
    parts: Sequence[ForestPart]
    shares: dict[int, float]

    @property
    def trees_per_part(self) -> list[int]:
        """The number of trees in each part."""
        return [part.getNumTrees for part in self.parts]

    @cached_property
    def _broadcast_trees(self) -> Broadcast:
        sc = self.preparation.encoder.vocabulary.sparkSession.sparkContext
        return sc.broadcast([tree for part in self.parts for tree in part.trees])

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted risk probability to a batch or streaming DataFrame. The score is never null."""
        bins, trees_bc = self.bins, self._broadcast_trees

        @F.arrow_udf(NUMBER)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            leaf_finder = LeafFinder(bins, trees_bc.value)
            predictors = [
                leaf_finder.through(tree, tree.value) for tree in trees_bc.value
            ]
            for batch in map(pa.concat_arrays, batched(batches, _BATCHES_PER_VOTE)):
                codes, row_indices = np.ascontiguousarray(bins.codes(batch)), np.arange(
                    len(batch)
                )
                decisions = leaf_finder.answers(codes)
                yield pa.array(
                    sum(
                        predictor(decisions, codes, row_indices)
                        for predictor in predictors
                    )
                    / len(predictors)
                )

        return (
            self.preparation.compact(ensure_min_partitions(rows))
            .withColumn(SCORE, predict(FEATURES_COLUMN))
            .drop(FEATURES_COLUMN)
        )

    def importances(self) -> DataFrame:
        """Return each encoded ``feature`` with its share of the forest's impurity reduction (``importancia``)."""
        features_df = self.preparation.encoder.input_names()
        importances_df = create_small_dataframe(
            features_df.sparkSession, list(self.shares.items()), _IMPORTANCE_SCHEMA
        )
        joined_df = features_df.join(importances_df, "position", "left").select(
            F.col("name").alias("feature"), "importancia"
        )
        return joined_df.fillna({"importancia": 0.0})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and its preprocessor. The previous model is replaced only after all writes succeed."""
        version = f"fit-{uuid.uuid4().hex}"
        model_dir = f"{path}/{version}"
        writers = [
            partial(part.save, spark, f"{model_dir}/trees-{index}")
            for index, part in enumerate(self.parts)
        ]
        threshold_rows = [
            (position, value)
            for position, thresholds in enumerate(self.bins.cuts)
            for value in thresholds
        ]
        for table, rows, schema in [
            ("cuts", threshold_rows, _THRESHOLD_SCHEMA),
            ("shares", list(self.shares.items()), _IMPORTANCE_SCHEMA),
        ]:
            writers.append(
                partial(
                    Table(spark, f"{model_dir}/{table}").replace,
                    create_small_dataframe(spark, rows, schema),
                )
            )
        run_concurrently(
            spark, partial(self.preparation.save, spark, model_dir), *writers
        )
        manifest = get_manifest_table(spark, path)
        manifest.replace(
            create_small_dataframe(spark, [(version, len(self.parts))], manifest.schema)
        )

    @classmethod
    def is_saved(cls, spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully saved forest."""
        return get_manifest_table(spark, path).exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a risk forest written by ``save``."""
        version, num_parts = get_manifest_table(spark, path).read().first()
        model_dir = f"{path}/{version}"
        tables = [
            Table(spark, f"{model_dir}/cuts", _THRESHOLD_SCHEMA),
            Table(spark, f"{model_dir}/shares", _IMPORTANCE_SCHEMA),
        ]
        if not tables[0].exists():
            raise InputError(
                f"the model in {path} has an earlier format; train it again"
            )
        loaders = [table.read().collect for table in tables]
        loaders += [
            partial(ForestPart.load, spark, f"{model_dir}/trees-{index}")
            for index in range(num_parts)
        ]
        preprocessor, threshold_rows, importances, *parts = run_concurrently(
            spark, partial(Preprocessor.load, spark, model_dir), *loaders
        )
        numeric_positions = range(len(preprocessor.encoder.numeric))
        thresholds = [
            sorted(row.cut for row in threshold_rows if row.position == position)
            for position in numeric_positions
        ]
        return cls(
            preprocessor,
            Bins.of(preprocessor.encoder, thresholds),
            parts,
            dict(importances),
        )


def fit_forest(
    training_df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    settings: ForestSettings = RISK_FOREST,
) -> Forest:
    """Fit a class-balanced random forest on all of ``training_df``, which is scanned several times."""
    counts = class_counts(training_df)
    if not counts:
        raise InputError("there are no labelled rows to learn from")
    preprocessor = Preprocessor.fit(training_df, numeric_cols, categorical_cols)
    labelled_df = training_df.filter(F.col(LABEL).isin(0, 1))
    row_count = sum(counts.values())
    class_weights = tuple(
        row_count / len(counts) / counts.get(label, row_count) for label in (0, 1)
    )
    return _train_forest(
        preprocessor,
        labelled_df,
        F.col(LABEL).cast("tinyint"),
        row_count,
        settings,
        class_weights,
        min(counts),
    )


def compute_regression_importances(
    rows: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    settings: ForestSettings = REGRESSION_FOREST,
) -> DataFrame:
    """Fit a regression forest on ``target_col`` and return each feature's share of error reduction (``importancia``)."""
    training_df = rows.filter(F.isnotnull(target_col))
    row_count, min_value, max_value = training_df.agg(
        F.count("*"), F.min(target_col), F.max(target_col)
    ).first()
    if row_count and not math.isfinite(max_value - min_value):
        raise InputError(f"{target_col} has values that are not finite")
    if min_value == max_value:
        zero_importances = [(name, 0.0) for name in numeric_cols]
        return create_small_dataframe(
            rows.sparkSession,
            zero_importances,
            build_schema(feature=TEXT, importancia=NUMBER),
        )
    preprocessor = Preprocessor.fit(training_df, numeric_cols, [])
    # Integer sums are exact in any order. Quantise at the finest scale whose bootstrap sum fits in 64 bits.
    scale = float(2 ** (60 - row_count.bit_length()))
    target = F.rint(
        (F.col(target_col) - min_value) / (max_value - min_value) * scale
    ).cast("long")
    return _train_forest(
        preprocessor, training_df, target, row_count, settings
    ).importances()


def _train_forest(
    preprocessor: Preprocessor,
    training_df: DataFrame,
    target: Column,
    row_count: int,
    settings: ForestSettings,
    class_weights: tuple[float, float] | None = None,
    fallback: float = 0.0,
) -> Forest:
    """Train a forest. A tree with an empty bootstrap sample, possible on tiny tables, predicts ``fallback``."""
    examples_df = preprocessor.compact(training_df).select(
        *KEY, FEATURES_COLUMN, target.alias(TARGET)
    )
    bins = Bins.fit(preprocessor.encoder, examples_df, settings.bins)
    num_features = preprocessor.encoder.width
    features_per_node = (
        math.ceil(math.sqrt(num_features)) if class_weights else num_features
    )
    rules = SplitRules(
        bins,
        features_per_node,
        settings.min_rows_per_leaf,
        settings.seed % 2**64,
        class_weights,
    )
    states = grow_trees(
        examples_df,
        row_count,
        rules,
        settings.trees,
        settings.max_depth,
        settings.pass_megabytes * 2**20,
    )
    trees, importances = [], Counter()
    for state in states:
        trees.append(
            state.tree._replace(
                value=np.nan_to_num(state.tree.value, copy=False, nan=fallback)
            )
        )
        total_gain = sum(state.gains.values())
        importances.update(
            {position: gain / total_gain for position, gain in state.gains.items()}
        )
    num_parts = math.ceil(settings.trees / settings.trees_per_part)
    total = importances.total()
    parts = [ForestPart(trees[index::num_parts]) for index in range(num_parts)]
    return Forest(
        preprocessor,
        bins,
        parts,
        {position: importance / total for position, importance in importances.items()},
    )


def get_manifest_table(spark: SparkSession, path: str) -> Table:
    """Return the manifest table, which points to the current model version under ``path`` and is written last."""
    return Table(spark, f"{path}/manifest", build_schema(folder=TEXT, parts=INT))
