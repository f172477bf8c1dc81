"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
), typed AS (
    SELECT *, coalesce(strlen(payload) >= 1000 AND page_id < largest, false) AS revisits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN largest END AS refers_to
FROM typed
"""

BOILERPLATE_REMOVAL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text,
           string_split(nullif(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS content
    FROM (SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM numbered)
), voters AS (
    SELECT min(row_no) AS row_no, min(source) AS site FROM numbered GROUP BY text
), common AS MATERIALIZED (
    SELECT content FROM lines JOIN voters USING (row_no) WHERE content != ''
    GROUP BY content HAVING count(DISTINCT site) >= 3
), rebuilt AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY line_no) AS kept
    FROM lines WHERE content NOT IN (FROM common) GROUP BY row_no
)
SELECT doc_id, CASE WHEN lines IS NULL THEN text ELSE coalesce(kept, '') END AS text,
       CAST(coalesce(len(lines), 0) AS INTEGER) AS n_lines,
       CAST(coalesce(len(lines), 0) - coalesce(n_kept, 0) AS INTEGER) AS n_removed
FROM numbered LEFT JOIN rebuilt USING (row_no)
"""
