"""DuckDB SQL for the part of ``plans.inbox`` that does not parse file contents."""

CHOSEN_EXPORT_FILES = """
    WITH files AS (
        SELECT *, lower(split_part(file_path, '/', -1)) AS name FROM inbox_files WHERE file_kind = 'export'),
    wanted AS (
        SELECT DISTINCT site, unnest(['TbAluno', 'TbDiarioAula', 'TbDiarioFrequencia', 'TbFaseNotaAluno',
                                      'TbAlunoTurmaHistorico', 'TbHistoricoNotas']) AS table_name
        FROM files),
    matches AS (
        SELECT *, CASE WHEN name = lower(table_name) || '.csv' THEN 'exact' ELSE 'prefix' END AS match_kind
        FROM wanted JOIN files USING (site)
        WHERE starts_with(name, lower(table_name)) AND ends_with(name, '.csv')
        QUALIFY match_kind = min(match_kind) OVER (PARTITION BY site, table_name))
    SELECT site, table_name, coalesce(match_kind, 'missing') AS match_kind,
           count(file_id) OVER (PARTITION BY site, table_name) AS candidates, file_id, file_path
    FROM wanted LEFT JOIN matches USING (site, table_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site, table_name
        ORDER BY contains(lower(file_path), 'originais anonimizados') DESC, length(file_path), file_id)"""
