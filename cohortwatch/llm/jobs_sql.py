"""DuckDB reference queries for the jobs in ``llm.jobs`` whose results can be specified exactly. Used only in tests."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

SHARED_LINE_REPORT = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position,
               regexp_replace(unnest(folded), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts,
                     string_split({_LOWERCASE_TEXT}, chr(10)) AS folded
              FROM documents)),
    shared AS (
        SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                           FILTER (doc_id = coalesce(keeper, doc_id)), '')) AS kept_sha256
    FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id"""

SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id,
               concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
              FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
                    FROM documents))
        WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(total - 3, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
        GROUP BY here, there, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS here FROM documents
        UNION SELECT doc_id, there FROM reached JOIN links USING (here))
    SELECT doc_id, size AS n_shingles, min(here) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
           if(revisits, original, NULL) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
                 max(page_id) OVER (PARTITION BY payload) AS original,
                 payload_bytes >= 1000 AND page_id < original AS revisits
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""
