"""DuckDB SQL for ``plans.exchange``."""

from cohortwatch.plans.common_sql import expand_template, gold
from cohortwatch.plans.ingestion_sql import QUARANTINE

_TEXT_COLUMNS = (
    """ra nome fase turma genero instituicao_ensino pedra atingiu_pv escola status_ativo
fase_analitica tipo_base_score""".split()
)

ALL_LAYERS = f"""
    SELECT * REPLACE ({expand_template("nullif(@, '') AS @", _TEXT_COLUMNS)}) FROM (
        SELECT 'silver' AS camada, * FROM student_years
        UNION ALL BY NAME SELECT 'quarantine' AS camada, * FROM ({QUARANTINE})
        UNION ALL BY NAME SELECT 'gold' AS camada, * FROM ({gold("student_years")})
        UNION ALL BY NAME SELECT 'scored' AS camada, * FROM scored_students)"""
