"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words), 2)), lambda place: array_to_string(words[place:place + 1], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

REPEATED_WORDS = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM places
),
starts AS (SELECT doc_id, word, place, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1
"""
