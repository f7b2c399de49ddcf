"""DuckDB SQL for ``plans.ingestion``."""

from cohortwatch.plans.common_sql import (
    INDICATORS,
    NUMBER_COLUMNS,
    PANEL_COLUMNS,
    strip_accents,
    expand_template,
    gold,
    number,
    strip_whitespace,
    union,
)
from cohortwatch.plans.exports_sql import RELATIONAL_FEATURES, key_from_name

COLUMNS = ", ".join(PANEL_COLUMNS)

_YEAR = "TRY_CAST(regexp_extract(sheet, '20[0-9][0-9]') AS INT)"
_LOWERCASE_HEADER = strip_accents(f"lower({strip_whitespace('spelling')})")
_NORMALIZED_HEADER = rf"regexp_replace(regexp_replace({_LOWERCASE_HEADER}, '[^\x00-\x7f]', '', 'g'), '\s+', ' ', 'g')"
_CANONICAL_COLUMN = """CASE
    WHEN ano_referencia IS NULL OR ano_referencia NOT IN (2022, 2023, 2024) THEN NULL
    WHEN header IN ('ra', 'fase', 'turma', 'genero', 'ian', 'ida', 'ieg', 'iaa', 'ips', 'ipv') THEN header
    WHEN header IN ('ano ingresso', 'atingiu pv', 'fase ideal') THEN replace(header, ' ', '_')
    WHEN header = 'instituicao de ensino' THEN 'instituicao_ensino'
    WHEN ano_referencia = 2022 THEN CASE header
        WHEN 'nome' THEN 'nome' WHEN 'idade 22' THEN 'idade' WHEN 'defas' THEN 'defasagem'
        WHEN 'pedra 22' THEN 'pedra' WHEN 'inde 22' THEN 'inde' WHEN 'matem' THEN 'matematica'
        WHEN 'portug' THEN 'portugues' WHEN 'ingles' THEN 'ingles' END
    WHEN header IN ('idade', 'defasagem', 'ipp') THEN header
    WHEN header = 'nome anonimizado' THEN 'nome'
    WHEN header = 'pedra ' || ano_referencia THEN 'pedra'
    WHEN header = 'inde ' || ano_referencia OR (ano_referencia = 2023 AND header = 'inde 23') THEN 'inde'
    WHEN header = 'mat' THEN 'matematica'
    WHEN header = 'por' THEN 'portugues'
    WHEN header = 'ing' THEN 'ingles'
    WHEN ano_referencia = 2024 AND header = 'escola' THEN 'escola'
    WHEN ano_referencia = 2024 AND header IN ('ativo/ inativo', 'ativo/ inativo.1') THEN 'status_ativo'
    END"""

_SHEET_CELLS = f"""(
    SELECT *, {_CANONICAL_COLUMN} AS canonical_column FROM (
        SELECT *, {_YEAR} AS ano_referencia, {_NORMALIZED_HEADER} AS header FROM (
            SELECT row_id, workbook, sheet, unnest(headers) AS spelling, unnest(cells) AS cell,
                   generate_subscripts(headers, 1) AS position
            FROM sheet_rows)
        WHERE spelling IS NOT NULL))"""

_PARSED_COLUMNS = (
    expand_template(f"{strip_whitespace('@')} AS @", ["ra", "nome"])
    + ", "
    + expand_template(f"{number('@')} AS @", NUMBER_COLUMNS)
)
_LEFTMOST_CELLS = expand_template(
    "first(cell ORDER BY position) FILTER (canonical_column = '@') AS @",
    [name for name in PANEL_COLUMNS if name != "ano_referencia"],
)

ALIGNED_SHEET_ROWS = f"""(
    SELECT * REPLACE ({_PARSED_COLUMNS}) FROM (
        SELECT row_id, ano_referencia, bool_or(canonical_column = 'ra') AS accepted, {_LEFTMOST_CELLS}
        FROM {_SHEET_CELLS} GROUP BY row_id, ano_referencia))"""
SHEET_RECORDS = f"(SELECT {COLUMNS}, row_id AS row_index FROM {ALIGNED_SHEET_ROWS} WHERE ra IS NOT NULL)"


def _legacy_year_query(year: int, year_specific_columns: str) -> str:
    return f"""
        SELECT line_no AS row_index, {key_from_name("nome")} AS ra, nome, {year} AS ano_referencia,
               {expand_template(f"@_{year} AS @", ["pedra", *INDICATORS])}, ponto_virada_{year} AS atingiu_pv,
               {expand_template("NULL::VARCHAR AS @", ["genero", "escola", "status_ativo"])}, {year_specific_columns}
        FROM legacy_wide WHERE nome IS NOT NULL"""


_LEGACY_YEARS = {
    2020: """instituicao_ensino_aluno_2020 AS instituicao_ensino, idade_aluno_2020 AS idade,
             anos_pm_2020 AS ano_ingresso, fase_turma_2020 AS turma""",
    2021: """instituicao_ensino_aluno_2021 AS instituicao_ensino, turma_2021 AS turma, fase_2021 AS fase,
             nivel_ideal_2021 AS fase_ideal, defasagem_2021 AS defasagem""",
    2022: """instituicao_ensino_aluno_2021 AS instituicao_ensino, turma_2022 AS turma, fase_2022 AS fase,
             nivel_ideal_2022 AS fase_ideal, defasagem_2022 AS defasagem, ano_ingresso_2022 AS ano_ingresso,
             nota_mat_2022 AS matematica, nota_port_2022 AS portugues, nota_ing_2022 AS ingles""",
}
_LEGACY_TEXT = " UNION ALL BY NAME ".join(
    _legacy_year_query(*layout) for layout in _LEGACY_YEARS.items()
)
_LEGACY_RECORDS = f"(SELECT {COLUMNS}, row_index FROM (SELECT * REPLACE ({_PARSED_COLUMNS}) FROM ({_LEGACY_TEXT})))"


def _deduplicate_clause(order_by: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY ra, ano_referencia ORDER BY {order_by} DESC) = 1"


_RECONCILED = f"""(
    SELECT * FROM (
        SELECT *, 'nova_2022_2024' AS source_system, 2 AS source_priority
        FROM {SHEET_RECORDS} {_deduplicate_clause("row_index")}
        UNION ALL
        SELECT *, 'antiga_2020_2022', 1 FROM {_LEGACY_RECORDS} {_deduplicate_clause("row_index")})
    {_deduplicate_clause("source_priority")})"""

_CHECKS = {
    "ra": "ra IS NOT NULL AND ra != ''",
    "ano_referencia": "ano_referencia IS NOT NULL AND ano_referencia BETWEEN 2020 AND 2035",
    "idade": "idade BETWEEN 0 AND 30",
    "ano_ingresso": "ano_ingresso BETWEEN 1990 AND 2035",
    **{
        name: f"{name} BETWEEN 0 AND {15 if name in ('iaa', 'ipv') else 10}"
        for name in INDICATORS
    },
    **{
        name: f"{name} BETWEEN 0 AND 10"
        for name in ("matematica", "portugues", "ingles")
    },
}
_POSSIBLE_ERRORS = ", ".join(
    f"CASE WHEN NOT ({check}) THEN {{field: '{name}', rule: $${check}$$, value: {name}::VARCHAR}} END"
    for name, check in _CHECKS.items()
)
ERRORS = f"list_filter([{_POSSIBLE_ERRORS}], lambda error: error IS NOT NULL)"


def valid_rows_query(relation: str) -> str:
    """Build a query for the valid rows of ``relation``, with ``fase`` and ``turma`` trimmed and null if empty."""
    cleaned_columns = expand_template(
        f"nullif({strip_whitespace('@')}, '') AS @", ["fase", "turma"]
    )
    return f"SELECT * REPLACE ({cleaned_columns}) FROM (SELECT {COLUMNS} FROM {relation} WHERE len({ERRORS}) = 0)"


SHEET_PANEL = (
    f"SELECT {COLUMNS} FROM {SHEET_RECORDS} {_deduplicate_clause('row_index')}"
)
LEGACY_PANEL = (
    f"SELECT {COLUMNS} FROM {_LEGACY_RECORDS} {_deduplicate_clause('row_index')}"
)
RECONCILED_PANEL = f"SELECT * EXCLUDE (row_index) FROM {_RECONCILED}"
SILVER = valid_rows_query(_RECONCILED)
GOLD_FROM_SOURCES = f"WITH silver AS ({SILVER}) {gold('silver')}"

ENRICHED_PANEL = f"""
    SELECT * FROM ({RECONCILED_PANEL}) LEFT JOIN ({RELATIONAL_FEATURES}) USING (ra, ano_referencia)"""

QUARANTINE = f"""
    SELECT ra, ano_referencia, source_system, row_index,
           array_to_string([error.field FOR error IN found], ',') AS failed_fields,
           len(found)::INT AS error_count, to_json(found)::VARCHAR AS errors
    FROM (SELECT *, {ERRORS} AS found FROM {_RECONCILED}) WHERE len(found) > 0"""

LINEAGE_COUNTS = f"""
    SELECT ano_referencia, source_system, count(*) AS linhas,
           count(*) FILTER (errors = 0) AS validas, count(*) FILTER (errors > 0) AS invalidas
    FROM (SELECT *, len({ERRORS}) AS errors FROM {_RECONCILED}) GROUP BY ALL"""

HEADER_AUDIT = f"""
    SELECT ano_referencia, header, canonical_column, count(DISTINCT spelling) AS spellings,
           count(DISTINCT (workbook, sheet)) AS sheets, count(DISTINCT row_id) AS linhas
    FROM {_SHEET_CELLS} GROUP BY ALL"""

REFUSED_SHEETS = f"""
    SELECT workbook, sheet,
           CASE WHEN {_YEAR} IS NULL THEN 'no year in the sheet name'
                WHEN {_YEAR} BETWEEN 2022 AND 2024 THEN 'no ra header'
                ELSE 'no known layout for the year' END AS reason,
           count(*) AS linhas
    FROM sheet_rows WHERE row_id NOT IN (SELECT row_id FROM {_SHEET_CELLS} WHERE canonical_column = 'ra')
    GROUP BY ALL"""

UNREADABLE_NUMBERS = f"""
    SELECT ano_referencia, canonical_column AS coluna, count(*) AS preenchidas,
           count(*) - count({number("cell")}) AS ilegiveis,
           count({number("replace(cell, ',', '.')")}) - count({number("cell")}) AS virgula_decimal
    FROM (SELECT * FROM {_SHEET_CELLS}
          QUALIFY position = min(position) OVER (PARTITION BY row_id, canonical_column))
    WHERE canonical_column IN {tuple(NUMBER_COLUMNS)} AND {strip_whitespace("cell")} != ''
      AND row_id IN (SELECT row_index FROM {SHEET_RECORDS})
    GROUP BY ALL"""

SOURCE_CONFLICTS = (
    f"WITH sheets AS ({SHEET_PANEL}), legacy AS ({LEGACY_PANEL}) SELECT * FROM "
    + union(
        """SELECT '@' AS coluna, count(*) FILTER (sheets.@ = legacy.@) AS iguais,
              count(*) FILTER (sheets.@ != legacy.@) AS diferentes,
              count(legacy.@) FILTER (sheets.@ IS NULL) AS perdidos
       FROM sheets JOIN legacy USING (ra, ano_referencia) HAVING count(*) > 0""",
        [name for name in PANEL_COLUMNS if name not in ("ra", "ano_referencia")],
    )
)
