"""DuckDB SQL for ``plans.panel``."""

from cohortwatch.plans.common_sql import (
    LABELLED,
    NUMBER_COLUMNS,
    PANEL_COLUMNS,
    RECENT_PANEL,
    expand_template,
    gold,
    labelled_subquery,
    with_next_observation,
)
from cohortwatch.plans.ingestion_sql import SILVER

_TEXT_COLUMNS = [
    name for name in PANEL_COLUMNS if name not in [*NUMBER_COLUMNS, "ano_referencia"]
]

GOLD = gold("student_years")

NEXT_OBSERVATIONS = f"SELECT ra, ano_referencia, COLUMNS('_next$') FROM {with_next_observation('student_years')}"

PUBLISHED_PANEL = f"""SELECT * REPLACE ({expand_template("nullif(@, '') AS @", _TEXT_COLUMNS)}) FROM {RECENT_PANEL}"""

MERGED_PANEL = f"""
    WITH delivery AS ({SILVER})
    SELECT *, 'kept' AS merge_action FROM student_years ANTI JOIN delivery USING (ra, ano_referencia)
    UNION ALL SELECT *, 'replaced' FROM delivery SEMI JOIN student_years USING (ra, ano_referencia)
    UNION ALL SELECT *, 'inserted' FROM delivery ANTI JOIN student_years USING (ra, ano_referencia)"""

LABEL_CHANGES = f"""
    WITH merged AS ({MERGED_PANEL})
    SELECT ra, ano_referencia, old.target_risco AS target_before, new.target_risco AS target_after,
           CASE WHEN target_before IS NULL THEN 'added' WHEN target_after IS NULL THEN 'removed'
                ELSE 'flipped' END AS label_change
    FROM {LABELLED} old FULL JOIN {labelled_subquery("merged")} new USING (ra, ano_referencia)
    WHERE target_before IS DISTINCT FROM target_after"""
