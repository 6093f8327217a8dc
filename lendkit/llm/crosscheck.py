"""Word-level DuckDB reference SQL that defines the expected results of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
),
placed AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
windows AS (
    SELECT row_no, doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS passage
    FROM placed
    WINDOW fifty AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
),
removed AS (
    SELECT DISTINCT row_no, unnest(range(place, place + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
),
words AS (
    SELECT row_no, place, word, removed.place IS NOT NULL AS is_removed,
           lag(is_removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS follows_removed
    FROM placed LEFT JOIN removed USING (row_no, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256,
       count(word) FILTER (is_removed AND NOT follows_removed) AS n_repeats
FROM (SELECT row_no, doc_id FROM texts) LEFT JOIN words USING (row_no)
GROUP BY row_no, doc_id
"""
