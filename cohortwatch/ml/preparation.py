"""Feature preprocessing that is fitted on training data and can then be applied to any DataFrame.

MLlib has equivalent stages, but its imputer approximates the median and does not support strings, its scaler
uses the sample standard deviation, and its indexer collects every category into a single process.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.errors import InputError
from cohortwatch.functions.literals import nested_literal, create_small_dataframe
from cohortwatch.functions.stats import is_non_constant
from cohortwatch.operators.joins import broadcast_if_small, materialize_if_small
from cohortwatch.operators.quantiles import medians
from cohortwatch.operators.ranking import running_totals
from cohortwatch.operators.reshape import drop_null_rows, melt
from cohortwatch.runtime import checkpoint, run_concurrently
from cohortwatch.schema import INT, LABEL, LOOK_AHEAD, NUMBER, TEXT, build_schema
from cohortwatch.sources.store import Table

FEATURES_COLUMN = "_features"

# Trees access individual inputs, which is much faster in a dense vector. Wider vectors are sparse
# and are built by joining with the vocabulary.
MAX_DENSE_WIDTH = 256

_IMPUTER_SCHEMA = build_schema(feature=TEXT, median=NUMBER, mode=TEXT)
_SCALER_SCHEMA = build_schema(feature=TEXT, mean=NUMBER, deviation=NUMBER)
_VOCABULARY_SCHEMA = build_schema(feature=TEXT, value=TEXT, position=INT)


@dataclass(frozen=True)
class Imputer:
    """Imputes nulls with the exact median (numeric) or the mode (categorical). All-null features have no entry."""

    medians: dict[str, float]
    modes: dict[str, str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> Self:
        """Compute the fill values. Ties for the mode resolve to the smallest category."""
        tasks = [
            lambda: medians(train_df, numeric),
            lambda: _compute_modes(train_df, categorical),
        ]
        return cls(*run_concurrently(train_df.sparkSession, *tasks))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Fill nulls, preserving non-null values and column types."""
        return rows.fillna(self.medians | self.modes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fill values as a table."""
        fill_values = self.medians | self.modes
        rows = [
            (name, self.medians.get(name), self.modes.get(name)) for name in fill_values
        ]
        Table(spark, path).replace(
            create_small_dataframe(spark, rows, _IMPUTER_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved imputer from ``path``."""
        rows = Table(spark, path, _IMPUTER_SCHEMA).read().collect()
        return cls(
            {row.feature: row.median for row in rows if row.median is not None},
            {row.feature: row.mode for row in rows if row.mode is not None},
        )


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by their mean and population standard deviation. All-null features have no entry."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, train_df: DataFrame, numeric: Sequence[str]) -> Self:
        """Compute the moments. A constant feature gets a standard deviation of 1, so it scales to 0."""
        long_df = drop_null_rows(
            melt(train_df, numeric, name="feature", value="value"), ["value"]
        )
        moments = long_df.groupBy("feature").agg(
            F.when(is_non_constant("value"), F.avg("value")).otherwise(F.min("value")),
            F.when(is_non_constant("value"), F.stddev_pop("value")).otherwise(1.0),
        )
        return cls(
            {feature: (mean, stddev) for feature, mean, stddev in moments.collect()}
        )

    def transform(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Replace each feature with its z-score, or add the z-scores as new columns if ``prefix`` is set."""
        return rows.withColumns(
            {
                prefix + name: (F.col(name) - mean) / stddev
                for name, (mean, stddev) in self.moments.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the moments as a table."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        Table(spark, path).replace(
            create_small_dataframe(spark, rows, _SCALER_SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved scaler from ``path``."""
        rows = Table(spark, path, _SCALER_SCHEMA).read().collect()
        return cls({feature: (mean, stddev) for feature, mean, stddev in rows})


@dataclass(frozen=True)
class Encoder:
    """Builds the feature vector: numeric features first, then a one-hot input per training category.

    ``vocabulary`` has one (``feature``, ``value``, ``position``) row per input, with a null value for numeric
    features. Free-text categories can have high cardinality, so it stays a DataFrame. ``categorical`` maps each
    feature to its range of positions.
    """

    numeric: list[str]
    categorical: dict[str, range]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> Self:
        """Build the vocabulary, sorting each feature's categories in code point order."""
        numeric_entries = [
            (feature, None, position) for position, feature in enumerate(numeric)
        ]
        vocabulary = create_small_dataframe(
            train_df.sparkSession, numeric_entries, _VOCABULARY_SCHEMA
        )
        if not categorical:
            return cls(list(numeric), {}, vocabulary)

        categories = checkpoint(
            _unpivot_categories(train_df, categorical).distinct()
        ).withColumn("_row", F.lit(1))
        cardinalities = dict(categories.groupBy("feature").count().collect())
        spans, start = {}, len(numeric)
        for feature in filter(cardinalities.get, categorical):
            spans[feature] = range(start, start + cardinalities[feature])
            start += cardinalities[feature]
        offsets = nested_literal(
            {feature: span.start for feature, span in spans.items()}, "map<string,int>"
        )
        position = (
            (offsets[F.col("feature")] + F.col("_row_before"))
            .cast("int")
            .alias("position")
        )
        ranked_df = running_totals(
            categories,
            ["feature"],
            ["value"],
            ["_row"],
            group_sizes=cardinalities.values(),
        )
        vocabulary = vocabulary.union(ranked_df.select("feature", "value", position))
        return cls(
            list(numeric),
            spans,
            materialize_if_small(vocabulary) or checkpoint(vocabulary),
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.numeric) + sum(map(len, self.categorical.values()))

    @property
    def is_dense(self) -> bool:
        """Whether the feature vector is short enough to use a dense representation."""
        return self.width <= MAX_DENSE_WIDTH

    def input_names(self) -> DataFrame:
        """Return each input's ``position`` and ``name``: ``<feature>`` if numeric, else ``<feature>_<category>``."""
        return self.vocabulary.withColumn("name", F.concat_ws("_", "feature", "value"))

    def hot_inputs(
        self, rows: DataFrame, key: Sequence[str], categorical: Sequence[str]
    ) -> DataFrame:
        """Return the active one-hot input per row and categorical feature, or null for an unseen category."""
        long_df = melt(rows, categorical, key, "feature", "value")
        return long_df.join(
            broadcast_if_small(self.input_names()), ["feature", "value"], "left"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the feature vector. Numeric features must be non-null; unseen categories encode as all zeros."""
        return self._dense(rows) if self.is_dense else self._sparse(rows)

    def compact(self, rows: DataFrame) -> DataFrame:
        """Add a compact feature array: numeric values, then each category's position (``width`` if unseen)."""
        if self.is_dense:
            values = (
                dict(self.vocabulary.select("position", "value").collect())
                if self.categorical
                else {}
            )
            indices = [
                F.array_position(
                    nested_literal(
                        [values[position] for position in span], "array<string>"
                    ),
                    F.col(name),
                )
                - 1
                for name, span in self.categorical.items()
            ]
        else:
            rows, index_cols = self._indexed(rows)
            indices = map(F.col, index_cols)
        positions = [
            F.when(index.between(0, len(span) - 1), index + span.start).otherwise(
                self.width
            )
            for span, index in zip(self.categorical.values(), indices)
        ]
        return rows.withColumn(
            FEATURES_COLUMN, F.array(*self.numeric, *positions).cast("array<double>")
        )

    def with_weighted_sum(
        self, rows: DataFrame, weights: Sequence[float], output: str
    ) -> DataFrame:
        """Add the dot product of each row's feature vector with ``weights``, without building the vector."""
        indexed_df, index_cols = self._indexed(rows)
        terms = [F.col(name) * weight for name, weight in zip(self.numeric, weights)]
        for span, index_col in zip(self.categorical.values(), index_cols):
            terms.append(
                F.get(
                    nested_literal(
                        [*weights[span.start : span.stop], 0.0], "array<double>"
                    ),
                    index_col,
                )
            )
        return indexed_df.withColumn(output, sum(terms, F.lit(0.0))).drop(*index_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary as a table."""
        Table(spark, path).replace(self.vocabulary.hint("rebalance"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved encoder from ``path``."""
        vocabulary = Table(spark, path, _VOCABULARY_SCHEMA).read()
        features = vocabulary.groupBy("feature").agg(
            F.min("position").alias("start"), F.count("value")
        )
        sorted_features = sorted(features.collect(), key=lambda row: row.start)
        numeric = [feature for feature, _, size in sorted_features if not size]
        spans = {
            feature: range(start, start + size)
            for feature, start, size in sorted_features
            if size
        }
        return cls(numeric, spans, vocabulary)

    def _dense(self, rows: DataFrame) -> DataFrame:
        values = {entry.position: entry.value for entry in self.vocabulary.collect()}

        def encode_one_hot(feature: str) -> Column:
            categories = nested_literal(
                [values[position] for position in self.categorical[feature]],
                "array<string>",
            )
            return F.transform(
                categories,
                lambda category: F.equal_null(category, feature).cast("double"),
            )

        numeric_array = F.array(*self.numeric).cast("array<double>")
        return rows.withColumn(
            FEATURES_COLUMN,
            array_to_vector(
                F.concat(numeric_array, *map(encode_one_hot, self.categorical))
            ),
        )

    def _sparse(self, rows: DataFrame) -> DataFrame:
        rows, index_cols = self._indexed(rows)
        one_hot_cols = [f"{index_col}_block" for index_col in index_cols]
        if index_cols:
            rows = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(rows)
                .transform(rows)
            )
        assembler = VectorAssembler(
            inputCols=self.numeric + one_hot_cols, outputCol=FEATURES_COLUMN
        )
        return assembler.transform(rows).drop(*index_cols, *one_hot_cols)

    def _indexed(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a category index column per categorical feature; return the DataFrame and the new column names."""
        index_cols = [f"_{feature}_index" for feature in self.categorical]
        for (feature, span), index_col in zip(self.categorical.items(), index_cols):
            entries = self.vocabulary.filter(F.col("feature") == feature)
            lookup_df = entries.select(
                F.col("value").alias(feature),
                (F.col("position") - span.start).alias(index_col),
            )
            # Unseen categories map to an extra last index, which the one-hot encoder drops.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(span) + 1}}
            index_or_default = F.coalesce(index_col, F.lit(len(span))).alias(
                index_col, metadata=metadata
            )
            rows = rows.join(broadcast_if_small(lookup_df), feature, "left").withColumn(
                index_col, index_or_default
            )
        return rows, index_cols


@dataclass(frozen=True)
class Preprocessor:
    """Pipeline that imputes, optionally scales, and encodes rows into feature vectors."""

    imputer: Imputer
    scaler: Scaler
    encoder: Encoder

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        scale: bool = False,
    ) -> Self:
        """Fit all stages on ``train_df``. A feature that is all null in training is always encoded as 0."""
        leakage_cols = sorted({*numeric, *categorical} & {LABEL, *LOOK_AHEAD})
        if leakage_cols:
            raise InputError(
                f"these columns are not known at scoring time: {', '.join(leakage_cols)}"
            )
        imputer, encoder = run_concurrently(
            train_df.sparkSession,
            lambda: Imputer.fit(train_df, numeric, categorical),
            lambda: Encoder.fit(train_df, numeric, categorical),
        )
        scaler = (
            Scaler.fit(imputer.transform(train_df), numeric) if scale else Scaler({})
        )
        return cls(imputer, scaler, encoder)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the feature vector, leaving the original columns unchanged, including their nulls."""
        return self.encoder.transform(self._ready_to_encode(rows)).select(
            "_row.*", FEATURES_COLUMN
        )

    def compact(self, rows: DataFrame) -> DataFrame:
        """Like ``transform``, but add the vector in the encoder's compact form."""
        return self.encoder.compact(self._ready_to_encode(rows)).select(
            "_row.*", FEATURES_COLUMN
        )

    def with_weighted_sum(
        self, rows: DataFrame, weights: Sequence[float], output: str
    ) -> DataFrame:
        """Like ``transform``, but add only the vector's dot product with ``weights``."""
        scored_df = self.encoder.with_weighted_sum(
            self._ready_to_encode(rows), weights, output
        )
        return scored_df.select("_row.*", output)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each stage as a table under ``path``."""
        self.imputer.save(spark, f"{path}/fill_values")
        self.scaler.save(spark, f"{path}/moments")
        self.encoder.save(spark, f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved preprocessor from ``path``."""
        return cls(
            Imputer.load(spark, f"{path}/fill_values"),
            Scaler.load(spark, f"{path}/moments"),
            Encoder.load(spark, f"{path}/vocabulary"),
        )

    def _ready_to_encode(self, rows: DataFrame) -> DataFrame:
        """Impute and scale the features, preserving the original columns in the ``_row`` struct."""
        zero_fills = {
            name: F.lit(0.0)
            for name in self.encoder.numeric
            if name not in self.imputer.medians
        }
        staged_df = rows.withColumns({"_row": F.struct(*rows.columns), **zero_fills})
        return self.scaler.transform(self.imputer.transform(staged_df))


def _unpivot_categories(rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    return drop_null_rows(
        melt(rows, categorical, name="feature", value="value"), ["value"]
    )


def _compute_modes(rows: DataFrame, categorical: Sequence[str]) -> dict[str, str]:
    if not categorical:
        return {}
    counts = _unpivot_categories(rows, categorical).groupBy("feature", "value").count()
    most_frequent = F.min_by("value", F.struct(-F.col("count"), "value"))
    modes = dict(counts.groupBy("feature").agg(most_frequent).collect())
    return {name: modes[name] for name in categorical if name in modes}
