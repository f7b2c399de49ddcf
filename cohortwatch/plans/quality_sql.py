"""DuckDB SQL for ``plans.quality``."""

from cohortwatch.plans.common_sql import (
    LABELLED,
    PANEL_COLUMNS,
    RECENT_YEARS_FILTER,
    RECENT_PANEL,
    TRAINING_LABELS,
    expand_template,
    percent_where,
    union,
    with_next_observation,
    with_phase_parts,
    distinct_years_text,
)
from cohortwatch.plans.ingestion_sql import SHEET_RECORDS

_PERIOD = "coalesce(ano_referencia::VARCHAR, 'total') AS periodo"
_WITH_LABELS = f"""(
    SELECT * FROM student_years
    LEFT JOIN (SELECT ra, ano_referencia, target_risco FROM {LABELLED}) USING (ra, ano_referencia))"""
_IN_GOLD = "target_risco IS NOT NULL"

_NULLS = union(
    f"""SELECT '@' AS coluna, count(*) - count(@) AS nulos, {percent_where("@ IS NULL")} AS pct_nulos
        FROM student_years""",
    PANEL_COLUMNS,
)
NULL_PROFILE = f"""
    SELECT row_number() OVER (ORDER BY nulos DESC, coluna)::INT AS posicao, * FROM {_NULLS}
    QUALIFY posicao <= 25"""

LABEL_INPUT_NULLS = f"""
    SELECT ano_referencia, count(*) AS registros,
           {expand_template(f"{percent_where('@ IS NULL')} AS pct_@_nulo", ["ida", "ian", "defasagem"])}
    FROM student_years GROUP BY ALL"""

KEY_AUDIT = f"""
    WITH sheets AS {SHEET_RECORDS}, silver_eda AS (FROM student_years), gold_eda AS {LABELLED}
    SELECT * FROM """ + union(
    f"""SELECT '@' AS base, count(*) AS linhas, count(DISTINCT ra) AS alunos_unicos,
               count(*) - count(DISTINCT (ra, ano_referencia)) AS chaves_duplicadas_ra_ano,
               {distinct_years_text()} AS anos
        FROM @ WHERE {RECENT_YEARS_FILTER}""",
    ["sheets", "silver_eda", "gold_eda"],
)

OVERVIEW = f"""
    SELECT count(*) AS registros_silver, count(target_risco) AS registros_gold,
           count(DISTINCT ra) AS alunos_unicos_silver,
           count(DISTINCT ra) FILTER ({_IN_GOLD}) AS alunos_unicos_gold,
           {distinct_years_text()} AS anos_silver, {distinct_years_text(_IN_GOLD)} AS anos_gold,
           {expand_template("count(DISTINCT @) AS @s_distintas", ["fase", "turma", "pedra"])}
    FROM {_WITH_LABELS} WHERE {RECENT_YEARS_FILTER}"""

LAYER_COVERAGE = f"""
    SELECT ano_referencia, count(*) AS registros_silver, count(DISTINCT ra) AS alunos_silver,
           count(target_risco) AS registros_gold, count(DISTINCT ra) FILTER ({_IN_GOLD}) AS alunos_gold,
           100 * avg(target_risco) AS taxa_risco, {percent_where(_IN_GOLD)} AS pct_silver_em_gold,
           CASE WHEN ano_referencia IN (2022, 2023) THEN 'treino/teste'
                WHEN ano_referencia = 2024 THEN 'scoring sem target' ELSE 'diagnóstico' END AS uso_modelagem
    FROM {_WITH_LABELS} GROUP BY ano_referencia"""

RISK_RATE = f"""
    SELECT {_PERIOD}, count(*) AS registros, count(DISTINCT ra) AS alunos,
           count(*) FILTER (target_risco = 0) AS sem_risco, count(*) FILTER (target_risco = 1) AS com_risco,
           {percent_where("target_risco = 0")} AS pct_sem_risco, {percent_where("target_risco = 1")} AS taxa_risco
    FROM {TRAINING_LABELS} GROUP BY ROLLUP (ano_referencia)"""

RISK_REASONS = f"""
    SELECT ano_referencia, (delta_ida_next <= -0.7::DOUBLE) IS TRUE AS queda_ida,
           (delta_ian_next >= 0.7::DOUBLE) IS TRUE AS alta_ian,
           (delta_defasagem_next > 0) IS TRUE AS alta_defasagem, count(*) AS registros,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY ano_referencia) AS percentual
    FROM {LABELLED} GROUP BY 1, 2, 3, 4"""

RULE_SENSITIVITY = f"""
    SELECT queda_ida_min, aumento_ian_min, ano_referencia, count(*) AS registros,
           count(*) FILTER (worse) AS com_risco, 100 * com_risco / registros AS taxa_risco,
           count(*) FILTER (worse AND target_risco = 0) AS entram,
           count(*) FILTER (NOT worse AND target_risco = 1) AS saem
    FROM (
        SELECT *, coalesce(delta_ida_next <= -queda_ida_min OR delta_ian_next >= aumento_ian_min
                           OR delta_defasagem_next > 0, false) AS worse
        FROM {LABELLED}, unnest([0.5, 0.7, 1.0, 1.5]::DOUBLE[]) falls(queda_ida_min),
             unnest([0.7, 5.0]::DOUBLE[]) rises(aumento_ian_min))
    GROUP BY queda_ida_min, aumento_ian_min, ano_referencia"""

RETENTION = f"""
    SELECT * FROM (SELECT ano_referencia, count(*) AS alunos FROM student_years GROUP BY ano_referencia)
    LEFT JOIN (
        SELECT ano_referencia, count(*) FILTER (ano_next = ano_referencia + 1) AS no_ano_seguinte,
               count(ano_next) - no_ano_seguinte AS apos_intervalo, count(*) - count(ano_next) AS sem_retorno,
               100 * no_ano_seguinte / count(*) AS pct_retencao
        FROM {with_next_observation("student_years")}
        WHERE ano_referencia < (SELECT max(ano_referencia) FROM student_years) GROUP BY ano_referencia
    ) USING (ano_referencia)"""

PHASE_PARTS = f"SELECT * FROM {with_phase_parts('(SELECT ra, ano_referencia, fase FROM student_years)')}"

PHASE_QUALITY = f"""
    SELECT {_PERIOD}, count(*) AS registros, count(DISTINCT fase) AS fases_originais,
           count(DISTINCT fase_analitica) AS fases_padronizadas,
           {percent_where("fase IS NULL")} AS pct_fase_nula, {percent_where("ida IS NULL")} AS pct_ida_nulo
    FROM {with_phase_parts(RECENT_PANEL)} GROUP BY ROLLUP (ano_referencia)"""

TOP_PHASE_VALUES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, fase NULLS LAST)::INT AS posicao,
           fase AS fase_original, count(*) AS registros
    FROM {RECENT_PANEL} GROUP BY fase QUALIFY posicao <= 30"""

PHASE_VALUES_BY_YEAR = f"""
    SELECT ano_referencia, count(DISTINCT fase)::INT AS n_valores,
           list_sort(list_distinct(list(fase))) AS valores
    FROM {RECENT_PANEL} GROUP BY ALL"""

_CATEGORIES = union(
    "SELECT '@' AS dimensao, coalesce(@, 'NULO') AS categoria, ano_referencia FROM parts",
    ["fase_original", "fase_analitica", "tipo_categoria_fase"],
)
PHASE_PRESENCE = f"""
    WITH parts AS (SELECT *, fase AS fase_original FROM {with_phase_parts(RECENT_PANEL)})
    SELECT dimensao, categoria, {expand_template("count(*) FILTER (ano_referencia = @) AS n_@", [2022, 2023, 2024])},
           count(*) AS total
    FROM {_CATEGORIES} GROUP BY ALL"""

PHASE_MAPPING = f"""
    SELECT tipo_categoria_fase, fase_norm, fase_analitica, turma_extraida,
           count(*) AS registros, {distinct_years_text()} AS anos
    FROM {with_phase_parts(RECENT_PANEL)} GROUP BY 1, 2, 3, 4"""
