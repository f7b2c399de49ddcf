"""DuckDB SQL for the ``plans.triage`` reports that do not require model fitting."""

from cohortwatch import wording
from cohortwatch.plans.common_sql import (
    NUMERIC_FEATURES,
    lookup_text,
    percent_where,
    union,
)

STORED_THRESHOLD = """coalesce(
    (SELECT threshold_modelo FROM scored_students WHERE threshold_modelo IS NOT NULL
     ORDER BY ra, ano_referencia LIMIT 1), 0.4::DOUBLE)"""

_TRIAGED = f"""(
    SELECT *, 100 * score_risco AS score_risco_pct, (score_risco >= t)::INT AS pred_risco_threshold,
           CASE WHEN score_risco >= greatest(0.7::DOUBLE, t + 0.2::DOUBLE) THEN 'Prioridade alta'
                WHEN score_risco >= t THEN 'Atenção' ELSE 'Monitorar' END AS situacao,
           {lookup_text("situacao", wording.ACTIONS)} AS acao_sugerida
    FROM (SELECT *, {STORED_THRESHOLD} AS t FROM scored_students))"""
_RANK_IN_YEAR = (
    "row_number() OVER (PARTITION BY ano_referencia ORDER BY score_risco DESC, ra)"
)

STATUSES = f"""
    SELECT ra, ano_referencia, score_risco, score_risco_pct, t AS threshold_modelo, pred_risco_threshold,
           situacao, acao_sugerida
    FROM {_TRIAGED}"""

SCORE_SUMMARY = f"""
    SELECT tipo_base_score, ano_referencia, count(*) AS registros, count(DISTINCT ra) AS alunos,
           avg(score_risco_pct) AS score_medio_pct, count(*) FILTER (score_risco >= t) AS alunos_sinalizados,
           {percent_where("score_risco >= t")} AS pct_sinalizados, t AS threshold_modelo
    FROM {_TRIAGED} GROUP BY ALL"""

YEARLY_KPIS = f"""
    SELECT ano_referencia, count(DISTINCT ra) AS alunos, count(*) FILTER (score_risco >= t) AS sinalizados,
           {percent_where("score_risco >= t")} AS pct_sinalizados,
           count(*) FILTER (situacao = 'Prioridade alta') AS prioridade_alta,
           avg(score_risco_pct) AS risco_medio_pct, bool_or(target_risco IS NOT NULL) AS tem_target_real
    FROM {_TRIAGED} GROUP BY ALL"""

PRIORITY_LIST = f"""
    SELECT ano_referencia, {_RANK_IN_YEAR}::INT AS posicao, ra, nome, fase_analitica, pedra, score_risco,
           printf('%.1f%%', score_risco_pct) AS risco_estimado, situacao, acao_sugerida
    FROM {_TRIAGED} QUALIFY posicao <= 20"""

WATCHLIST = f"""
    SELECT ra, ano_referencia, nome, score_risco, {_RANK_IN_YEAR} AS posicao,
           count(*) OVER (PARTITION BY ano_referencia) AS alunos_no_ano
    FROM scored_students QUALIFY posicao <= (15 * alunos_no_ano + 99) // 100"""

STUDENT_LOOKUP_RESULTS = f"""
    SELECT request_id, r.ano_referencia, aluno_label, ra IS NOT NULL AS encontrado, ra, score_risco, situacao,
           CASE WHEN encontrado THEN target_risco IS NOT NULL END AS tem_target_real
    FROM lookup_requests r LEFT JOIN {_TRIAGED} s
      ON r.ano_referencia = s.ano_referencia AND aluno_label = ra || ' | ' || coalesce(nome, 'sem nome')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ra) = 1"""

GROUP_STATISTICS = """
    WITH slice AS (
        SELECT * FROM scored_students
        WHERE target_risco IS NOT NULL AND (ano_referencia IN (2022, 2023) OR 2 > (
            SELECT count(DISTINCT target_risco) FROM scored_students WHERE ano_referencia IN (2022, 2023))))
    SELECT * FROM """ + union(
    """SELECT '@' AS feature, count(*) AS n, median(if(@ = 0, 0, @)) AS median,
              CASE WHEN count(DISTINCT @) > 1 THEN stddev_samp(@) ELSE 1 END AS std,
              CASE WHEN least(count(DISTINCT @), count(DISTINCT target_risco)) > 1 THEN corr(@, target_risco)
                   ELSE 0 END AS corr_target
       FROM slice WHERE @ IS NOT NULL""",
    NUMERIC_FEATURES,
)

_UNPIVOTED_FEATURES = union(
    "SELECT ra, ano_referencia, '@' AS feature, @ AS value FROM scored_students",
    NUMERIC_FEATURES,
)
_FACTORS = f"""(
    SELECT ra, ano_referencia, feature, coalesce(value, median) AS valor_aluno, median AS mediana_base,
           valor_aluno - median AS desvio, std, weight::DOUBLE AS importancia_global,
           abs(desvio) / std * importancia_global AS contribuicao_proxy
    FROM {_UNPIVOTED_FEATURES} JOIN ({GROUP_STATISTICS}) USING (feature)
    JOIN (VALUES ('ida', 0.16), ('ips', 0.12), ('inde', 0.10), ('ieg', 0.09), ('ipv', 0.09),
                 ('matematica', 0.08), ('portugues', 0.08), ('iaa', 0.07), ('ipp', 0.05), ('defasagem', 0.05),
                 ('idade', 0.04), ('ian', 0.02)) weights(feature, weight) USING (feature)
    WHERE median IS NOT NULL)"""

TOP_FACTORS = f"""
    SELECT ra, ano_referencia, row_number() OVER student::INT AS posicao, * EXCLUDE (ra, ano_referencia)
    FROM {_FACTORS}
    WINDOW student AS (PARTITION BY ra, ano_referencia ORDER BY contribuicao_proxy DESC, feature)
    QUALIFY posicao <= 5"""

FACTOR_CARDS = f"""
    SELECT ra, ano_referencia,
           row_number() OVER (student ORDER BY classe, contribuicao_proxy DESC, feature)::INT AS posicao,
           feature, classe, (count(*) FILTER (classe = 'attention') OVER student)::INT AS pontos_atencao,
           printf('%.1f', valor_aluno) AS valor, printf('%.1f', mediana_base) AS referencia,
           printf('%+.1f', desvio + 0.0) AS diferenca,
           {lookup_text("feature", {key: name for key, (name, _) in wording.FACTORS.items()})} AS fator,
           {lookup_text("feature", {key: hint for key, (_, hint) in wording.FACTORS.items()})} AS dica,
           {lookup_text("classe", wording.BADGES)} AS leitura,
           CASE classe
                WHEN 'attention' THEN if(desvio > 0, '{wording.ABOVE_IS_BAD}', '{wording.BELOW_IS_BAD}')
                WHEN 'positive' THEN if(desvio > 0, '{wording.ABOVE_IS_GOOD}', '{wording.BELOW_IS_GOOD}')
                ELSE '{wording.NEAR_MEDIAN}' END AS mensagem
    FROM (SELECT *, CASE WHEN abs(desvio) <= greatest(0.15::DOUBLE * std, 0.2::DOUBLE) THEN 'neutral'
                         WHEN (feature IN ('idade', 'defasagem')) = (desvio > 0) THEN 'attention'
                         ELSE 'positive' END AS classe
          FROM {_FACTORS})
    WINDOW student AS (PARTITION BY ra, ano_referencia) QUALIFY posicao <= 6"""
