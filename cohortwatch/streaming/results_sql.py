"""DuckDB reference queries for the final output of the streaming jobs. Used only by the tests."""

from cohortwatch.plans.common_sql import LABELLED
from cohortwatch.plans.ingestion_sql import (
    ALIGNED_SHEET_ROWS,
    ERRORS,
    SHEET_PANEL,
    valid_rows_query,
)
from cohortwatch.plans.triage_sql import PRIORITY_LIST

SILVER_FROM_SHEETS = valid_rows_query(f"({SHEET_PANEL})")

DAILY_DELIVERY_QUALITY = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS dia, count(*) AS linhas,
           count(*) FILTER (accepted IS NOT TRUE) AS recusadas,
           count(*) FILTER (accepted AND ra IS NULL) AS sem_chave,
           count(ra) FILTER (errors > 0) AS invalidas, count(ra) FILTER (errors = 0) AS validas
    FROM sheet_rows LEFT JOIN (SELECT *, len({ERRORS}) AS errors FROM {ALIGNED_SHEET_ROWS}) USING (row_id)
    GROUP BY dia"""

RISK_LABELS = f"SELECT ra, ano_referencia, ano_next, COLUMNS('^delta_'), target_risco FROM {LABELLED}"

HIGHEST_RISK = (
    f"SELECT * EXCLUDE (risco_estimado, situacao, acao_sugerida) FROM ({PRIORITY_LIST})"
)
