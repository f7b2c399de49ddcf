"""DuckDB SQL for ``plans.questions``."""

from cohortwatch.plans.common_sql import (
    INDICATORS,
    RECENT_GOLD,
    RECENT_PANEL,
    expand_template,
    quartile,
    union,
    with_phase_parts,
)

_YEARS = [2022, 2023, 2024]
_BANDS = "['Severa', 'Moderada', 'Adequada']"
_BAND = "CASE WHEN ian <= 4 THEN 'Severa' WHEN ian <= 6 THEN 'Moderada' WHEN ian > 6 THEN 'Adequada' END"
_IPP_WITH_BAND = f"(SELECT {_BAND} AS faixa_ian, ian, ipp FROM {RECENT_PANEL} WHERE ian + ipp IS NOT NULL)"
_PHASE_RESULTS = f"(SELECT * FROM {with_phase_parts(RECENT_PANEL)} WHERE ida IS NOT NULL AND fase IS NOT NULL)"
_ENGAGEMENT = f"(SELECT * FROM {RECENT_PANEL} WHERE ieg + ida + ipv IS NOT NULL)"

BAND_DISTRIBUTION = f"""
    SELECT ano_referencia, faixa_ian, alunos, 100 * alunos / nullif(sum(alunos) OVER year, 0) AS percentual,
           alunos > 0 AND 1 = row_number() OVER (
               PARTITION BY ano_referencia ORDER BY alunos DESC, list_position({_BANDS}, faixa_ian)
           ) AS predominante
    FROM (SELECT ano_referencia, faixa_ian, count(*) FILTER ({_BAND} = faixa_ian) AS alunos
          FROM (SELECT *, unnest({_BANDS}) AS faixa_ian FROM {RECENT_PANEL}) GROUP BY ALL)
    WINDOW year AS (PARTITION BY ano_referencia)"""

_YEARLY_MEANS = union(
    f"""SELECT '@' AS indicador, ano_referencia, count(@) AS n, avg(@) AS media
        FROM {RECENT_PANEL} GROUP BY ALL HAVING n > 0""",
    ["ida", "ipv"],
)
YEARLY_TREND = f"""
    SELECT *, first(media) OVER (PARTITION BY indicador ORDER BY ano_referencia DESC)
            - first(media) OVER (PARTITION BY indicador ORDER BY ano_referencia) AS variacao_periodo
    FROM {_YEARLY_MEANS}"""

RESULT_BY_PHASE_AND_YEAR = f"""
    SELECT fase_analitica, {expand_template("avg(ida) FILTER (ano_referencia = @) AS ida_@", _YEARS)},
           {expand_template("count(*) FILTER (ano_referencia = @) AS n_@", _YEARS)},
           count(DISTINCT ano_referencia) >= 2 AS comparavel
    FROM {_PHASE_RESULTS} GROUP BY ALL"""

PHASE_TREND_SERIES = f"""
    SELECT fase_analitica, ano_referencia, avg(ida) AS ida_medio, count(*) AS qtd_registros,
           (sum(count(*)) OVER (PARTITION BY fase_analitica))::BIGINT AS volume_total
    FROM {_PHASE_RESULTS} GROUP BY 1, 2 QUALIFY volume_total >= 10"""

ENGAGEMENT_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS indicador_a, '{b}' AS indicador_b, count(*) AS n,
               CASE WHEN least(count(DISTINCT {a}), count(DISTINCT {b})) > 1 THEN corr({a}, {b}) END
               AS correlacao
        FROM {_ENGAGEMENT}"""
    for a in ("ieg", "ida", "ipv")
    for b in ("ieg", "ida", "ipv")
)

ENGAGEMENT_LINES = "SELECT * FROM " + union(
    f"""SELECT '@' AS indicador, count(*) AS n,
               CASE WHEN count(DISTINCT ieg) > 1 THEN covar_pop(@, ieg) / var_pop(ieg) END AS inclinacao,
               avg(@) - inclinacao * avg(ieg) AS intercepto
        FROM {_ENGAGEMENT}""",
    ["ida", "ipv"],
)

SELF_ASSESSMENT_QUARTILES = f"""
    SELECT faixa_iaa, {expand_template("avg(@) AS @_media", ["iaa", "ida", "ieg"])}, count(*) AS n
    FROM (SELECT *, {quartile("iaa")} AS faixa_iaa FROM {RECENT_PANEL} WHERE iaa + ida + ieg IS NOT NULL)
    GROUP BY ALL"""

PSYCHOSOCIAL_QUARTILE_RISK = f"""
    SELECT faixa_ips, 100 * avg(target_risco) AS risco_medio, avg(delta_ida_next) AS delta_ida_medio,
           count(*) AS n
    FROM (SELECT *, {quartile("ips")} AS faixa_ips FROM {RECENT_GOLD} WHERE ips IS NOT NULL) GROUP BY ALL"""

IPP_BY_BAND = f"""
    SELECT faixa_ian, avg(ian) AS ian_medio, avg(ipp) AS ipp_medio, count(ipp) AS n
    FROM (SELECT unnest({_BANDS}) AS faixa_ian) LEFT JOIN {_IPP_WITH_BAND} USING (faixa_ian) GROUP BY ALL"""

IPP_BOXES = f"""
    SELECT faixa_ian, count(*) AS n, q1, mediana, q3, min(ipp) FILTER (inside) AS bigode_inferior,
           max(ipp) FILTER (inside) AS bigode_superior, count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, quantile_cont(ipp, 0.25) OVER band AS q1, median(ipp) OVER band AS mediana,
                 quantile_cont(ipp, 0.75) OVER band AS q3,
                 ipp BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM {_IPP_WITH_BAND} WINDOW band AS (PARTITION BY faixa_ian))
    GROUP BY ALL"""

_MEDIAN_SPLIT_LABELS = expand_template(
    "upper('@') || CASE WHEN @ >= median(@) OVER () THEN '_Alto' ELSE '_Baixo' END",
    ["ida", "ieg", "ips", "ipp"],
)
MEDIAN_SPLIT_PROFILES = f"""
    SELECT row_number() OVER (ORDER BY avg(inde) DESC, combinacao)::INT AS posicao,
           combinacao, avg(inde) AS inde_medio, count(*) AS n
    FROM (SELECT inde, concat_ws(' | ', {_MEDIAN_SPLIT_LABELS}) AS combinacao
          FROM {RECENT_PANEL} WHERE ida + ieg + ips + ipp + inde IS NOT NULL)
    GROUP BY combinacao HAVING n >= 30 QUALIFY posicao <= 10"""

_CLASS_MEANS = union(
    """SELECT '@' AS indicador, avg(@) FILTER (target_risco = 0) AS sem_risco_0,
              avg(@) FILTER (target_risco = 1) AS com_risco_1, com_risco_1 - sem_risco_0 AS dif_1_menos_0
       FROM gold""",
    [*INDICATORS, "defasagem", "delta_ida_next", "delta_ian_next"],
)
CLASS_CONTRAST = f"""
    WITH gold AS {RECENT_GOLD}
    SELECT *, row_number() OVER (ORDER BY dif_1_menos_0 DESC NULLS LAST, indicador)::INT AS posicao,
           posicao <= 3 AS top_up, posicao >= 9 AS top_down
    FROM {_CLASS_MEANS}"""

TIER_TREND = f"""
    SELECT ano_referencia, pedra, avg(inde) AS inde_medio, 100 * avg(target_risco) AS risco_medio,
           count(*) AS n
    FROM {RECENT_GOLD} WHERE pedra IS NOT NULL GROUP BY ALL"""

_SEGMENT = ", ".join(
    f"coalesce({quartile(name)}, '{name.upper()}_Q1')" for name in ("ian", "ida", "ieg")
)
RISK_SEGMENTS = f"""
    SELECT row_number() OVER (ORDER BY sum(target_risco) / count(*) DESC, segmento)::INT AS posicao,
           segmento, 100 * avg(target_risco) AS risco_medio, avg(inde) AS inde_medio, count(*) AS n
    FROM (SELECT *, concat_ws(' | ', {_SEGMENT}) AS segmento FROM {RECENT_GOLD})
    GROUP BY segmento HAVING n >= 40 QUALIFY posicao <= 10"""

INDICATOR_QUARTILES = " UNION ALL ".join(
    f"""SELECT ra, ano_referencia, '{name}' AS indicador, {name} AS valor, {quartile(name)} AS faixa
        FROM {RECENT_PANEL}"""
    for name in ("ian", "ida", "ieg", "ips", "ipp", "inde")
)

LOW_ENGAGEMENT_ALERTS = """
    SELECT ra, ano_referencia, nome, turma, ieg,
           quantile_cont(ieg, 0.25) OVER (PARTITION BY ano_referencia) AS ieg_p25
    FROM student_years QUALIFY ieg < ieg_p25"""
