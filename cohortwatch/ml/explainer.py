"""Random forest for triage: provides feature importances for explanations and scores unscored tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.errors import InputError, require_columns
from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.ml.dataset import build_training_filter
from cohortwatch.ml.forest import RISK_FOREST, Forest, ForestSettings, fit_forest
from cohortwatch.runtime import stage
from cohortwatch.schema import (
    KEY,
    LABEL,
    NUMBER,
    NUMERIC_FEATURES,
    SCORE,
    TEXT,
    build_schema,
)


def require_triage_columns(df: DataFrame) -> None:
    """Raise ``InputError`` unless ``df`` has the key columns and either a score or a label to train on."""
    require_columns(df.columns, KEY, "the table to triage")
    if SCORE not in df.columns and LABEL not in df.columns:
        raise InputError(
            f"the table to triage has neither a score ({SCORE}) nor a label ({LABEL})"
        )


@dataclass(frozen=True)
class Explainer:
    """A forest on the numeric features alone. There is none if the table had no labelled row."""

    forest: Forest | None

    @classmethod
    def fit(cls, df: DataFrame, settings: ForestSettings = RISK_FOREST) -> Self:
        """Fit on the training subset of ``df``. Existing scores are never used as features."""
        require_triage_columns(df)
        training_df = df.filter(build_training_filter(df))
        features = [name for name in NUMERIC_FEATURES if name in df.columns]
        return cls(
            None
            if training_df.isEmpty()
            else fit_forest(training_df, features, [], settings)
        )

    def importances(self) -> dict[str, float]:
        """Return the importance of each numeric feature, or 0 for features not seen in training."""
        fitted_importances = (
            dict(self.forest.importances().collect()) if self.forest else {}
        )
        return {name: fitted_importances.get(name, 0.0) for name in NUMERIC_FEATURES}

    def medians(self) -> dict[str, float]:
        """Return each feature's exact median over the training subset, omitting features with no values."""
        return self.forest.preparation.imputer.medians if self.forest else {}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its imputation median and importance."""
        rows = [
            (name, self.medians().get(name), importance)
            for name, importance in self.importances().items()
        ]
        return create_small_dataframe(
            spark, rows, build_schema(feature=TEXT, median=NUMBER, importance=NUMBER)
        )

    def ensure_scores(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged if it has a score column; otherwise score it once and stage the result."""
        if SCORE in df.columns:
            return df
        if self.forest is None:
            raise InputError(
                "the table to triage has no score, and no labelled row to learn one from"
            )
        return stage(self.forest.score(df))
