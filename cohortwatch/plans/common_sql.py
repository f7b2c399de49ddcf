"""Shared fragments of the DuckDB reference queries that the tests use to verify the jobs.

The queries favour clarity over performance and define their own column lists and constants to
avoid sharing bugs with the Spark code. They are not run by any job.
"""

from collections.abc import Iterable, Mapping

INDICATORS = "inde ian ida ieg iaa ips ipp ipv".split()
PANEL_COLUMNS = [
    *"ra nome ano_referencia fase turma idade genero ano_ingresso instituicao_ensino pedra".split(),
    *INDICATORS,
    *"atingiu_pv defasagem fase_ideal matematica portugues ingles escola status_ativo".split(),
]
NUMBER_COLUMNS = [
    *INDICATORS,
    *"idade ano_ingresso defasagem fase_ideal matematica portugues ingles".split(),
]
NUMERIC_FEATURES = [*"ano_referencia idade ano_ingresso".split(), *INDICATORS]
NUMERIC_FEATURES += "defasagem matematica portugues".split()
CATEGORICAL_FEATURES = "genero instituicao_ensino pedra fase_analitica".split()

RECENT_YEARS_FILTER = "ano_referencia BETWEEN 2022 AND 2024"
RECENT_PANEL = f"(SELECT * FROM student_years WHERE {RECENT_YEARS_FILTER})"


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(template: str, names: Iterable[object]) -> str:
    """Build a UNION ALL subquery by expanding ``template`` for each name."""
    return f"({expand_template(template, names, ' UNION ALL ')})"


def lookup_text(key: str, mapping: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``key`` in ``mapping``."""
    return (
        f"CASE {key} "
        + " ".join(f"WHEN '{name}' THEN '{text}'" for name, text in mapping.items())
        + " END"
    )


def strip_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def strip_accents(expr: str) -> str:
    """Approximate NFKD with accents removed, covering Latin letters, ordinal indicators and full-width digits."""
    normalized = rf"regexp_replace(strip_accents({expr}), '\pZ', ' ', 'g')"
    return f"translate({normalized}, 'ªº０１２３４５６７８９', 'ao0123456789')"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or returns null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({strip_whitespace(expr)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({strip_whitespace(expr)}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a date string as a timestamp, or returns null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    parsed = (
        f"try_strptime({strip_whitespace(expr)}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])"
    )
    return f"CASE WHEN regexp_full_match({strip_whitespace(expr)}, '{pattern}') THEN {parsed} END"


def percent_where(condition: str) -> str:
    """Build an aggregate expression for the percentage of rows that meet ``condition``."""
    return f"100 * avg(({condition})::INT)"


def distinct_years_text(condition: str = "true") -> str:
    """Build an aggregate expression for the distinct years as a sorted, comma-separated string."""
    years = f"list_sort(list(DISTINCT ano_referencia) FILTER ({condition}))"
    return f"coalesce(array_to_string({years}, ', '), '')"


def with_next_observation(panel: str) -> str:
    """Build a subquery that joins each ``panel`` row to the student's next observation and adds the deltas."""
    columns = ["ida", "ian", "defasagem"]
    return f"""(
        SELECT now.*, later.ano_referencia AS ano_next, {expand_template("later.@ AS @_next", columns)},
               {expand_template("later.@ - now.@ AS delta_@_next", columns)}
        FROM {panel} now ASOF LEFT JOIN {panel} later
          ON now.ra = later.ra AND now.ano_referencia < later.ano_referencia)"""


def labelled_subquery(panel: str) -> str:
    """Build a subquery that adds the risk label to ``panel`` and drops rows that cannot be labelled."""
    return f"""(
        SELECT *, coalesce(delta_ida_next <= -0.7::DOUBLE OR delta_ian_next >= 0.7::DOUBLE
                           OR delta_defasagem_next > 0, false)::INT AS target_risco
        FROM {with_next_observation(panel)} WHERE coalesce(ida_next, ian_next, defasagem_next) IS NOT NULL)"""


def gold(panel: str) -> str:
    """Build the query that derives the gold table from ``panel``."""
    median_fills = expand_template(
        "coalesce(@, median(@) OVER ()) AS @",
        "ian ida ieg iaa ips inde defasagem".split(),
    )
    excluded_columns = "ano_next, fase_ideal, atingiu_pv, escola, status_ativo, ingles"
    return f"SELECT * EXCLUDE ({excluded_columns}) REPLACE ({median_fills}) FROM {labelled_subquery(panel)}"


def with_phase_parts(relation: str) -> str:
    """Build a subquery that adds the four columns parsed from the phase code to ``relation``."""
    uppercased = strip_accents(f"upper({strip_whitespace('fase')})")
    normalized = rf"regexp_replace({uppercased}, '\s+', ' ', 'g')"
    return rf"""(
        SELECT * EXCLUDE (code, level, kind),
               CASE kind WHEN 'AGRUPAMENTO' THEN 'ALFA'
                         WHEN 'OUTROS/NAO_CLASSIFICADO' THEN kind || ' - ' || fase_norm
                         ELSE 'FASE ' || level END AS fase_analitica,
               CASE kind WHEN 'TURMA_MISTURADA_NA_FASE' THEN level || code[-1] END AS turma_extraida,
               kind AS tipo_categoria_fase
        FROM (
            SELECT *, regexp_replace({normalized}, '\.0$', '') AS fase_norm,
                   trim(regexp_replace(fase_norm, '^FASE', '')) AS code,
                   TRY_CAST(regexp_extract(code, '^[0-9]+') AS HUGEINT)::VARCHAR AS level,
                   CASE WHEN fase IS NULL THEN 'NULO'
                        WHEN contains(code, 'ALFA') THEN 'AGRUPAMENTO'
                        WHEN regexp_full_match(code, '[0-9]+') THEN 'FASE_SERIE_CICLO'
                        WHEN regexp_full_match(code, '[0-9]+ ?[A-Z]') THEN 'TURMA_MISTURADA_NA_FASE'
                        ELSE 'OUTROS/NAO_CLASSIFICADO' END AS kind
            FROM {relation}))"""


def quartile(column: str) -> str:
    """Build a window expression that labels each row with its equal-frequency quartile of ``column``."""
    rank = f"row_number() OVER (ORDER BY {column} NULLS LAST, ra, ano_referencia)"
    num_buckets = f"least(4, count(DISTINCT {column}) OVER ())"
    bucket = f"greatest(1, ceil(({rank} - 1) * {num_buckets} / greatest(1, count({column}) OVER () - 1)))::INT"
    return f"CASE WHEN {column} IS NOT NULL THEN '{column.upper()}_Q' || {bucket} END"


LABELLED = labelled_subquery("student_years")
TRAINING_LABELS = f"(SELECT * FROM {LABELLED} WHERE ano_referencia IN (2022, 2023))"
RECENT_GOLD = f"(SELECT * FROM ({gold('student_years')}) WHERE {RECENT_YEARS_FILTER})"
