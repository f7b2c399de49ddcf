"""Explain risk scores by each feature's deviation from the cohort median, weighted by feature importance.

This is a heuristic, not a decomposition of the model's prediction. Factors are computed and sorted
within each student's row, so no shuffle is required.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import wording
from cohortwatch.functions.literals import nested_literal, translate
from cohortwatch.functions.stats import correlation, is_non_constant
from cohortwatch.functions.text import one_decimal, signed_one_decimal
from cohortwatch.operators.quantiles import medians
from cohortwatch.operators.reshape import drop_null_rows, melt, with_placeholder_rows
from cohortwatch.schema import KEY, LABEL, NUMERIC_FEATURES, YEAR

# Calendar years help the model but tell staff nothing about a student.
EXCLUDED_FEATURES = (YEAR, "ano_ingresso")
HIGHER_IS_WORSE = ("idade", "defasagem")
HIGHER_IS_BETTER = tuple(
    name for name in NUMERIC_FEATURES if name not in EXCLUDED_FEATURES + HIGHER_IS_WORSE
)

# Fallback feature importances, used when no model has been fitted.
DEFAULT_IMPORTANCES = {
    "ida": 0.16,
    "ips": 0.12,
    "inde": 0.10,
    "ieg": 0.09,
    "ipv": 0.09,
    "matematica": 0.08,
    "portugues": 0.08,
    "iaa": 0.07,
    "ipp": 0.05,
    "defasagem": 0.05,
    "idade": 0.04,
    "ian": 0.02,
}

# A value is neutral if it is within max(NEUTRAL_SHARE * std, NEUTRAL_MARGIN) of the median.
NEUTRAL_SHARE = 0.15
NEUTRAL_MARGIN = 0.2

# Factor classes in card display order.
FACTOR_CLASSES = ["attention", "neutral", "positive"]
_ATTENTION, _NEUTRAL, _POSITIVE = range(3)


class Factor(NamedTuple):
    """A feature with its cohort median, standard deviation and importance."""

    feature: str
    median: float
    std: float
    importance: float

    def value(self) -> Column:
        """Return the feature value, imputing nulls with the median."""
        return F.coalesce(self.feature, F.lit(self.median))

    def contribution(self) -> Column:
        """Return the distance from the median in standard deviations, weighted by importance."""
        return F.abs(self.value() - self.median) / self.std * self.importance

    def reading(self) -> Column:
        """Return the index of the factor's class in ``FACTOR_CLASSES``."""
        directional_deviation = (self.value() - self.median) * _direction(self.feature)
        tolerance = max(NEUTRAL_SHARE * self.std, NEUTRAL_MARGIN)
        return (
            F.when(directional_deviation < -tolerance, _ATTENTION)
            .when(directional_deviation > tolerance, _POSITIVE)
            .otherwise(_NEUTRAL)
        )


def group_statistics(
    training_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    known_medians: dict[str, float] | None = None,
) -> DataFrame:
    """Compute each feature's count, exact median, sample standard deviation and correlation with the label.

    The standard deviation defaults to 1 if it is zero or undefined. Pass ``known_medians`` computed
    from the same rows to avoid an extra scan.
    """
    median_map = nested_literal(
        medians(training_df, features) if known_medians is None else known_medians,
        "map<string,double>",
    )
    values_df = drop_null_rows(
        melt(training_df, features, [LABEL], "feature", "value"), ["value"]
    )
    return (
        with_placeholder_rows(values_df, "feature", features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.try_element_at(median_map, "feature").alias("median"),
            F.when(is_non_constant("value"), F.stddev_samp("value"))
            .otherwise(1.0)
            .alias("std"),
            F.coalesce(correlation("value", LABEL), F.lit(0.0)).alias("corr_target"),
        )
    )


def build_factors(
    stats_df: DataFrame, importances: Mapping[str, float] = DEFAULT_IMPORTANCES
) -> list[Factor]:
    """Build a factor for each non-excluded feature that has a median and an importance, sorted by name."""
    return sorted(
        Factor(row.feature, row.median, row.std, importances[row.feature])
        for row in stats_df.collect()
        if row.median is not None
        and row.feature in importances
        and row.feature not in EXCLUDED_FEATURES
    )


def top_factors(
    scored_df: DataFrame, factors: Sequence[Factor], limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` factors per student-year, ranked by contribution, then by order in ``factors``."""
    top_factors_df = _explode_top_factors(
        scored_df.select(*KEY, _factor_structs(factors, by_class=False)), factors, limit
    )
    return top_factors_df.select(
        *KEY,
        "posicao",
        "factor.feature",
        F.col("entry.value").alias("valor_aluno"),
        F.col("factor.median").alias("mediana_base"),
        "desvio",
        "factor.std",
        F.col("factor.importance").alias("importancia_global"),
        F.abs("entry.rank").alias("contribuicao_proxy"),
    )


def factor_cards(
    scored_df: DataFrame, factors: Sequence[Factor], limit: int = 6
) -> DataFrame:
    """Build display cards for each student-year, ranked by class (attention first), then by contribution."""
    entries_df = scored_df.select(
        *KEY, attention_count(factors), _factor_structs(factors, by_class=True)
    )
    feature = F.col("factor.feature")
    deviation = F.col("desvio")
    class_index = F.col("entry.reading")
    factor_class = F.get(F.lit(FACTOR_CLASSES), class_index)
    is_near_median = F.abs(deviation) <= F.greatest(
        F.col("factor.std") * NEUTRAL_SHARE, F.lit(NEUTRAL_MARGIN)
    )
    has_unknown_direction = (class_index == _NEUTRAL) & ~is_near_median
    is_above_median = deviation > 0
    message = (
        F.when(
            class_index == _ATTENTION,
            F.when(is_above_median, wording.ABOVE_IS_BAD).otherwise(
                wording.BELOW_IS_BAD
            ),
        )
        .when(
            class_index == _POSITIVE,
            F.when(is_above_median, wording.ABOVE_IS_GOOD).otherwise(
                wording.BELOW_IS_GOOD
            ),
        )
        .when(has_unknown_direction, wording.UNKNOWN_DIRECTION)
        .otherwise(wording.NEAR_MEDIAN)
    )
    badge = F.when(has_unknown_direction, wording.UNKNOWN_DIRECTION_BADGE)
    display_names, hints = (
        {key: texts[index] for key, texts in wording.FACTORS.items()}
        for index in (0, 1)
    )
    formatted_medians = {factor.feature: f"{factor.median:.1f}" for factor in factors}
    return _explode_top_factors(entries_df, factors, limit).select(
        *KEY,
        "posicao",
        feature,
        factor_class.alias("classe"),
        "pontos_atencao",
        one_decimal(F.col("entry.value")).alias("valor"),
        translate(feature, formatted_medians).alias("referencia"),
        signed_one_decimal(deviation).alias("diferenca"),
        F.coalesce(translate(feature, display_names), feature).alias("fator"),
        F.coalesce(translate(feature, hints), F.lit(wording.OTHER_FACTOR_HINT)).alias(
            "dica"
        ),
        badge.otherwise(translate(factor_class, wording.BADGES)).alias("leitura"),
        message.alias("mensagem"),
    )


def attention_count(factors: Sequence[Factor]) -> Column:
    """Count the factors that need attention in each row."""
    flags = [(factor.reading() == _ATTENTION).cast("int") for factor in factors]
    return sum(flags, F.lit(0)).alias("pontos_atencao")


def main_factor(factors: Sequence[Factor]) -> Column:
    """Return the feature with the largest contribution in each row, or null if ``factors`` is empty."""
    top_entry = F.array_min(_factor_structs(factors, by_class=False))
    return F.get(_factors_literal(factors), top_entry["index"])["feature"].alias(
        "fator_principal"
    )


def _direction(feature: str) -> int:
    """Return 1 if a higher value is better, -1 if it is worse, and 0 if unknown."""
    return (feature in HIGHER_IS_BETTER) - (feature in HIGHER_IS_WORSE)


def _factor_structs(factors: Sequence[Factor], by_class: bool) -> Column:
    """Build an array with one struct per factor. Sorting it ascending gives the display order."""

    def build_entry(index: int, factor: Factor) -> Column:
        class_index = factor.reading() if by_class else F.lit(_NEUTRAL)
        return F.struct(
            class_index, -factor.contribution(), F.lit(index), factor.value()
        )

    entries = F.array(
        *[build_entry(index, factor) for index, factor in enumerate(factors)]
    )
    return entries.cast(
        "array<struct<reading:int,rank:double,index:int,value:double>>"
    ).alias("entries")


def _factors_literal(factors: Sequence[Factor]) -> Column:
    fields = "feature:string,median:double,std:double,importance:double"
    return nested_literal(
        [factor._asdict() for factor in factors], f"array<struct<{fields}>>"
    )


def _explode_top_factors(
    df: DataFrame, factors: Sequence[Factor], limit: int
) -> DataFrame:
    """Explode the top ``limit`` entries, adding each one's ``factor``, position and deviation from the median."""
    top_entries = F.posexplode(F.slice(F.sort_array("entries"), 1, limit)).alias(
        "place", "entry"
    )
    return (
        df.select("*", top_entries)
        .withColumns(
            {
                "posicao": F.col("place") + 1,
                "factor": F.get(_factors_literal(factors), "entry.index"),
            }
        )
        .withColumn("desvio", F.col("entry.value") - F.col("factor.median"))
    )
