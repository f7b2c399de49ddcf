"""DuckDB SQL for ``plans.story``."""

from cohortwatch.plans import questions_sql
from cohortwatch.plans.common_sql import RECENT_GOLD

HEADLINE_FACTS = f"""
    SELECT 'taxa_risco_media' AS fact, 'total' AS item, 100 * avg(target_risco) AS value FROM {RECENT_GOLD}
    UNION ALL
    SELECT 'n_alunos', 'total', count(DISTINCT ra) FROM {RECENT_GOLD}
    UNION ALL
    SELECT 'q1_faixa_pred', ano_referencia || ' ' || faixa_ian, percentual
    FROM ({questions_sql.BAND_DISTRIBUTION}) WHERE predominante
    UNION ALL
    SELECT 'q2_ida_delta', 'total', any_value(variacao_periodo)
    FROM ({questions_sql.YEARLY_TREND}) WHERE indicador = 'ida'
    UNION ALL
    SELECT CASE WHEN comparavel THEN 'q2_fases_comparacao_temporal' ELSE 'q2_fases_cautela' END,
           fase_analitica, sign(n_2022) + sign(n_2023) + sign(n_2024)
    FROM ({questions_sql.RESULT_BY_PHASE_AND_YEAR})
    UNION ALL
    SELECT 'q3_corr', 'ieg_' || indicador_b, correlacao
    FROM ({questions_sql.ENGAGEMENT_CORRELATIONS}) WHERE indicador_a = 'ieg' AND indicador_b IN ('ida', 'ipv')
    UNION ALL
    SELECT CASE WHEN top_up THEN 'q9_top_up' ELSE 'q9_top_down' END, indicador, dif_1_menos_0
    FROM ({questions_sql.CLASS_CONTRAST}) WHERE top_up OR top_down"""
