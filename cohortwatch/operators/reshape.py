"""DataFrame reshaping: schema alignment, unions, unpivoting and filling in missing groups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cohortwatch.functions.literals import create_small_dataframe
from cohortwatch.functions.stats import percent
from cohortwatch.schema import ANALYSIS_YEARS, TEXT, YEAR, build_schema


def conform_to_schema(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Select the given columns in order, adding missing columns as typed nulls and dropping extra ones."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            name if name in existing_cols else F.lit(None).cast(dtype).alias(name)
            for name, dtype in column_types.items()
        ]
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def filter_years(df: DataFrame, years: Sequence[int] = ANALYSIS_YEARS) -> DataFrame:
    """Filter to the given years. On a stored layer this prunes the other years' files."""
    return df.filter(F.col(YEAR).isin(list(years)))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports predicate pushdown."""
    return df.filter(
        reduce(Column.__and__, [F.col(name).isNotNull() for name in columns])
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a ``select`` expression that explodes each input row into one row per record, without a shuffle."""
    structs = [
        F.struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "indicador",
    value: str = "valor",
) -> DataFrame:
    """Unpivot ``columns`` into name and value rows, preserving null values."""
    return df.unpivot(list(keep), list(columns), name, value)


def with_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[str]
) -> DataFrame:
    """Add an otherwise null row per value, so that grouping by ``column`` includes empty groups."""
    schema = build_schema(**{column: TEXT})
    return union_by_name(
        [
            df,
            create_small_dataframe(
                df.sparkSession, [[value] for value in values], schema
            ),
        ]
    )


def rollup_by_year(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate per year and overall in a single pass. ``periodo`` is the year or ``total`` (always present)."""
    period = (
        F.when(F.grouping(YEAR) == 1, "total")
        .otherwise(F.col(YEAR).cast("string"))
        .alias("periodo")
    )
    rollup = df.rollup(YEAR).agg(period, F.struct(*measures).alias("found"))
    # A rollup of empty input has no grand total, so build a fallback row without scanning any data.
    fallback_total = df.limit(0).agg(
        F.lit("total").alias("periodo"), F.struct(*measures).alias("if_empty")
    )
    combined = combine_summaries([rollup, fallback_total], ["periodo"])
    return combined.select(
        "periodo", F.coalesce("found", "if_empty").alias("row")
    ).select("periodo", "row.*")


def with_percent_of_total(
    counts: DataFrame, count_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``percentual``: each aggregated row's ``count_col`` as a percentage of its group's total."""
    return counts.withColumn(
        "percentual", percent(count_col, F.sum(count_col).over(Window.partitionBy(*by)))
    )


def combine_summaries(
    summaries: Iterable[DataFrame], key: Sequence[str] = ()
) -> DataFrame:
    """Combine summaries column-wise. Each summary must have at most one row per ``key``."""
    unioned = union_by_name(summaries)
    return unioned.groupBy(*key).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in key]
    )


def count_values(
    df: DataFrame, by: Sequence[str], column: str, count_col: str
) -> DataFrame:
    """Count the occurrences of each non-null value of a parsed ``column`` per group.

    Nulls are dropped after aggregation. An earlier filter would be pushed down and parse the text again.
    """
    return (
        df.groupBy(*by, column)
        .agg(F.count(column).alias(count_col))
        .filter(F.col(count_col) > 0)
    )
