"""DuckDB SQL for ``plans.features``."""

from cohortwatch.plans.common_sql import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TRAINING_LABELS,
    expand_template,
    gold,
    percent_where,
    union,
    with_phase_parts,
)

_FEATURES = ", ".join(NUMERIC_FEATURES + CATEGORICAL_FEATURES)

MODEL_INPUT = f"""
    SELECT ra, {_FEATURES}, target_risco, 'historico_rotulado_2022_2023' AS tipo_base_score
    FROM {with_phase_parts(f"({gold('student_years')})")} WHERE ano_referencia IN (2022, 2023)
    UNION ALL
    SELECT ra, {_FEATURES}, NULL, 'aplicacao_2024_sem_target'
    FROM {with_phase_parts("student_years")} WHERE ano_referencia = 2024"""

_MEDIAN_FILLS = expand_template(
    "coalesce(@, (SELECT median(@) FROM training)) AS @", NUMERIC_FEATURES[1:]
)
_MODE_FILLS = expand_template(
    "coalesce(@, (SELECT @ FROM training WHERE @ IS NOT NULL GROUP BY @ ORDER BY -count(*), @ LIMIT 1)) AS @",
    CATEGORICAL_FEATURES,
)
_COHORTS = f"""
    WITH cohorts AS ({MODEL_INPUT}),
    training AS (SELECT * FROM cohorts WHERE ano_referencia < 2024),
    filled AS (SELECT * EXCLUDE (target_risco) REPLACE ({_MEDIAN_FILLS}, {_MODE_FILLS}) FROM cohorts)"""

IMPUTED_FEATURES = f"{_COHORTS} SELECT * FROM filled"

FEATURE_AUDIT = f"{_COHORTS} SELECT * FROM " + union(
    f"""SELECT '@' AS feature,
               CASE WHEN '@' IN {tuple(NUMERIC_FEATURES)} THEN 'numerica' ELSE 'categorica' END AS tipo,
               {percent_where("@ IS NULL")} FILTER (ano_referencia < 2024) AS pct_nulo_treino,
               {percent_where("@ IS NULL")} FILTER (ano_referencia = 2024) AS pct_nulo_2024,
               count(DISTINCT @) FILTER (ano_referencia < 2024) AS n_unicos_treino
        FROM cohorts""",
    NUMERIC_FEATURES + CATEGORICAL_FEATURES,
)

_VALUE_COUNTS = """
    SELECT @ AS value, count(*) FILTER (ano_referencia < 2024) AS past, count(*) - past AS present
    FROM filled WHERE @ IS NOT NULL GROUP BY @"""
_SIDES = "coalesce(sum(past), 0)::BIGINT AS n_treino, coalesce(sum(present), 0)::BIGINT AS n_2024"
_NUMERIC_DRIFT = union(
    f"""SELECT '@' AS feature, 'numerica' AS tipo, {_SIDES}, max(gap) AS distancia,
               sum((value NOT BETWEEN lowest AND highest)::INT * present) AS fora_do_treino
        FROM (
            SELECT *, min(value) FILTER (past > 0) OVER () AS lowest,
                   max(value) FILTER (past > 0) OVER () AS highest,
                   abs(sum(past) OVER (ORDER BY value) / sum(past) OVER ()
                       - sum(present) OVER (ORDER BY value) / sum(present) OVER ()) AS gap
            FROM ({_VALUE_COUNTS}))""",
    NUMERIC_FEATURES[1:],
)
_CATEGORY_DRIFT = union(
    f"""SELECT '@', 'categorica', {_SIDES}, sum(gap) / 2, sum((past = 0)::INT * present)
        FROM (
            SELECT *, abs(past / sum(past) OVER () - present / sum(present) OVER ()) AS gap
            FROM ({_VALUE_COUNTS}))""",
    CATEGORICAL_FEATURES,
)
FEATURE_DRIFT = f"""
    {_COHORTS}
    SELECT * REPLACE (if(n_treino * n_2024 > 0, distancia, NULL) AS distancia,
                      if(n_treino * n_2024 > 0, fora_do_treino, NULL)::BIGINT AS fora_do_treino)
    FROM ({_NUMERIC_DRIFT} UNION ALL {_CATEGORY_DRIFT})"""

_Z_SCORES = expand_template(
    """(@ - (SELECT avg(@) FROM fitted))
       / (SELECT CASE WHEN count(DISTINCT @) > 1 THEN stddev_pop(@) ELSE 1 END FROM fitted) AS z_@""",
    NUMERIC_FEATURES,
)
SCALED_FEATURES = f"""
    {_COHORTS}, fitted AS (SELECT * FROM filled WHERE ano_referencia < 2024)
    SELECT ra, ano_referencia, tipo_base_score, {_Z_SCORES} FROM filled"""

_CATEGORIES = union(
    "SELECT ra, ano_referencia, '@' AS feature, @ AS value FROM filled",
    CATEGORICAL_FEATURES,
)
ONE_HOT_POSITIONS = f"""
    {_COHORTS}, categories AS {_CATEGORIES},
    vocabulary AS (
        SELECT feature, value, feature || '_' || value AS coluna,
               row_number() OVER (ORDER BY list_position({CATEGORICAL_FEATURES}, feature), value) AS place
        FROM categories WHERE ano_referencia < 2024 AND value IS NOT NULL GROUP BY feature, value)
    SELECT ra, ano_referencia, feature, coluna, (13 + place)::INT AS posicao,
           (SELECT 14 + count(*) FROM vocabulary)::INT AS largura
    FROM categories LEFT JOIN vocabulary USING (feature, value)"""

CLASS_WEIGHTS = f"""
    SELECT ra, ano_referencia, target_risco,
           count(*) OVER () / count(DISTINCT target_risco) OVER ()
                            / count(*) OVER (PARTITION BY target_risco) AS peso
    FROM {TRAINING_LABELS}"""
