"""Row-level validation of student-year records for the silver layer, with error details for rejected rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.parsing import to_utc_date
from cohortwatch.functions.text import blank_to_null
from cohortwatch.schema import ERROR_TYPES, KEY, PANEL_COLUMNS, STUDENT, YEAR

# Possible outcomes for an ingested sheet row: refused, missing key, invalid or valid.
OUTCOMES = ["recusadas", "sem_chave", "invalidas", "validas"]


class ValidationRule(NamedTuple):
    """A SQL predicate on one field. As with a CHECK constraint, false is a violation and null passes."""

    field: str
    check: str


def range_rule(field: str, low: float, high: float) -> ValidationRule:
    """Build a rule that requires non-null values to be within inclusive bounds."""
    return ValidationRule(field, f"{field} BETWEEN {low} AND {high}")


# Validation rules for student-year records, in canonical column order.
PANEL_RULES = (
    ValidationRule("ra", "ra IS NOT NULL AND ra != ''"),
    ValidationRule(
        "ano_referencia",
        "ano_referencia IS NOT NULL AND ano_referencia BETWEEN 2020 AND 2035",
    ),
    range_rule("idade", 0, 30),
    range_rule("ano_ingresso", 1990, 2035),
    range_rule("inde", 0, 10),
    range_rule("ian", 0, 10),
    range_rule("ida", 0, 10),
    range_rule("ieg", 0, 10),
    range_rule("iaa", 0, 15),
    range_rule("ips", 0, 10),
    range_rule("ipp", 0, 10),
    range_rule("ipv", 0, 15),
    range_rule("matematica", 0, 10),
    range_rule("portugues", 0, 10),
    range_rule("ingles", 0, 10),
)


def is_valid(rules: Sequence[ValidationRule] = PANEL_RULES) -> Column:
    """Return a non-null boolean column that is true when the row passes every rule."""
    return F.expr(" AND ".join(f"({rule.check}) IS NOT FALSE" for rule in rules))


def normalize_codes(df: DataFrame) -> DataFrame:
    """Trim the phase and class codes, converting blanks to null."""
    return df.withColumns({name: blank_to_null(name) for name in ("fase", "turma")})


def filter_valid_rows(
    df: DataFrame,
    extra: Sequence[str] = (),
    rules: Sequence[ValidationRule] = PANEL_RULES,
) -> DataFrame:
    """Return valid rows with normalized codes, selecting the canonical and ``extra`` columns."""
    return normalize_codes(df.filter(is_valid(rules))).select(*PANEL_COLUMNS, *extra)


def with_errors(
    df: DataFrame, rules: Sequence[ValidationRule] = PANEL_RULES
) -> DataFrame:
    """Add ``failed_fields``, ``error_count`` and ``errors``, a JSON array of field, rule and value."""

    def build_error_struct(rule: ValidationRule) -> Column:
        details = F.struct(
            F.lit(rule.field).alias("field"),
            F.lit(rule.check).alias("rule"),
            F.expr(f"string({rule.field}) AS value"),
        )
        return F.when(F.expr(f"NOT ({rule.check})"), details)

    errors_df = df.withColumn(
        "errors", F.array_compact(F.array(*map(build_error_struct, rules)))
    )
    return errors_df.withColumns(
        {
            "failed_fields": F.array_join("errors.field", ","),
            "error_count": F.size("errors"),
            "errors": F.to_json("errors", {"ignoreNullFields": "false"}),
        }
    )


def rejected_rows(
    df: DataFrame,
    lineage_columns: Sequence[str],
    rules: Sequence[ValidationRule] = PANEL_RULES,
) -> DataFrame:
    """Return the key, ``lineage_columns`` and all validation errors for each invalid row."""
    rejected_df = with_errors(df.filter(~is_valid(rules)), rules)
    return rejected_df.select(*KEY, *lineage_columns, *ERROR_TYPES)


def lineage_counts(
    reconciled_df: DataFrame, rules: Sequence[ValidationRule] = PANEL_RULES
) -> DataFrame:
    """Count total, valid and invalid rows by year and the source system selected during reconciliation."""
    return reconciled_df.groupBy(YEAR, "source_system").agg(
        F.count("*").alias("linhas"),
        F.count_if(is_valid(rules)).alias("validas"),
        F.count_if(~is_valid(rules)).alias("invalidas"),
    )


def daily_outcomes(
    aligned_df: DataFrame, rules: Sequence[ValidationRule] = PANEL_RULES
) -> DataFrame:
    """Count aligned sheet rows per UTC receipt date, in total and by first matching outcome."""
    refused, missing_key, invalid, valid = OUTCOMES
    outcome = (
        F.when(F.isnotnull("refusal"), refused)
        .when(F.isnull(STUDENT), missing_key)
        .when(~is_valid(rules), invalid)
        .otherwise(valid)
    )
    outcomes_df = aligned_df.select(
        to_utc_date("received_at").alias("dia"), outcome.alias("outcome")
    )
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    return outcomes_df.groupBy("dia").agg(F.count("*").alias("linhas"), *counts)
