"""DuckDB SQL for ``plans.exports``. Unlike the jobs, it spells out every match of every join."""

from cohortwatch.plans.common_sql import (
    LABELLED,
    parse_timestamp,
    number,
    strip_whitespace,
    union,
)

FEATURES = """freq_registros freq_tx_presenca freq_tx_falta fase_nota_media fase_faltas_total
    fase_aulas_total hist_nota_final_media hist_faltas_anual_media hist_disciplinas""".split()


def key_from_name(name: str) -> str:
    """The panel key behind a typed name."""
    text = strip_whitespace(name)
    is_anonymised = f"regexp_full_match(lower({text}), 'aluno[-_ ]?[0-9]+')"
    return f"CASE WHEN {is_anonymised} THEN 'RA-' || regexp_extract({text}, '[0-9]+') ELSE {text} END"


STUDENT_KEYS = f"""
    SELECT DISTINCT id_aluno, {key_from_name("nome_aluno")} AS ra
    FROM tb_aluno WHERE id_aluno IS NOT NULL AND nome_aluno IS NOT NULL"""

_LESSONS = f"(SELECT *, {parse_timestamp('data_aula')} AS held FROM tb_diario_aula)"
_EVENTS = f"(SELECT *, {parse_timestamp('data_ocorrencia')} AS held FROM tb_aluno_turma_historico)"
_HISTORY = f"""(
    SELECT *, {number("ano_conclusao")} AS finished,
           CASE WHEN finished = floor(finished) THEN TRY_CAST(finished AS INT) END AS ano_referencia
    FROM tb_historico_notas)"""

ATTENDANCE_FEATURES = f"""
    SELECT ra, year(held)::INT AS ano_referencia, count(id_diario_frequencia) AS freq_registros,
           avg((status = 'P')::INT) AS freq_tx_presenca, avg(starts_with(status, 'F')::INT) AS freq_tx_falta
    FROM (SELECT *, upper({strip_whitespace("st_presenca_falta")}) AS status FROM tb_diario_frequencia)
    JOIN {_LESSONS} USING (id_diario_aula) JOIN ({STUDENT_KEYS}) USING (id_aluno)
    WHERE held IS NOT NULL GROUP BY ALL"""

TERM_GRADE_FEATURES = f"""
    SELECT ra, year(held)::INT AS ano_referencia, avg({number("nota_fase")}) AS fase_nota_media,
           coalesce(sum({number("faltas")}), 0) AS fase_faltas_total,
           coalesce(sum({number("quant_aulas_dadas")}), 0) AS fase_aulas_total
    FROM tb_fase_nota_aluno JOIN {_EVENTS} USING (id_aluno, id_turma) JOIN ({STUDENT_KEYS}) USING (id_aluno)
    WHERE held IS NOT NULL GROUP BY ALL"""

FINAL_GRADE_FEATURES = f"""
    SELECT ra, ano_referencia, avg({number("nota_final")}) AS hist_nota_final_media,
           avg({number("quantidade_faltas_anual")}) AS hist_faltas_anual_media,
           count(DISTINCT id_disciplina) AS hist_disciplinas
    FROM {_HISTORY} JOIN ({STUDENT_KEYS}) USING (id_aluno)
    WHERE ano_referencia IS NOT NULL GROUP BY ALL"""

RELATIONAL_FEATURES = f"""
    SELECT * FROM ({ATTENDANCE_FEATURES})
    FULL JOIN ({TERM_GRADE_FEATURES}) USING (ra, ano_referencia)
    FULL JOIN ({FINAL_GRADE_FEATURES}) USING (ra, ano_referencia)"""

EXPORT_LOSSES = f"""
    WITH facts AS (
        SELECT 'tb_diario_frequencia' AS table_name, id_aluno,
               (SELECT max(held IS NOT NULL) FROM {_LESSONS} l WHERE l.id_diario_aula = f.id_diario_aula)
               AS has_year
        FROM tb_diario_frequencia f
        UNION ALL
        SELECT 'tb_fase_nota_aluno', id_aluno,
               (SELECT max(held IS NOT NULL) FROM {_EVENTS} e
                WHERE e.id_aluno = g.id_aluno AND e.id_turma = g.id_turma)
        FROM tb_fase_nota_aluno g
        UNION ALL
        SELECT 'tb_historico_notas', id_aluno, ano_referencia IS NOT NULL FROM {_HISTORY})
    SELECT table_name,
           CASE WHEN (id_aluno IN (SELECT id_aluno FROM ({STUDENT_KEYS}))) IS NOT TRUE THEN 'no_student'
                WHEN has_year IS NULL THEN 'no_link' WHEN has_year THEN 'used' ELSE 'no_year' END AS outcome,
           count(*) AS linhas, 100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS percentual
    FROM facts GROUP BY table_name, outcome"""

EXPORT_FEATURE_CONTRAST = f"""
    WITH enriched AS (SELECT * FROM {LABELLED} LEFT JOIN ({RELATIONAL_FEATURES}) USING (ra, ano_referencia))
    SELECT *, com_risco_1 - sem_risco_0 AS dif_1_menos_0 FROM """ + union(
    """SELECT '@' AS feature, count(@) FILTER (target_risco = 0) AS n_0,
              count(@) FILTER (target_risco = 1) AS n_1, avg(@) FILTER (target_risco = 0) AS sem_risco_0,
              avg(@) FILTER (target_risco = 1) AS com_risco_1 FROM enriched""",
    FEATURES,
)

EXACT_STUDENTS_REACHED = f"""
    SELECT periodo, count(*) AS registros, count(DISTINCT id_aluno) AS alunos
    FROM (SELECT id_aluno, unnest([strftime(held, '%Y-%m'), strftime(held, '%Y'), 'total']) AS periodo
          FROM tb_diario_frequencia JOIN {_LESSONS} USING (id_diario_aula) WHERE held IS NOT NULL)
    GROUP BY periodo"""
