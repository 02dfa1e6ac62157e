"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

# split(doc_id, text, words): each document with its text split on whitespace.
SPLIT_WORDS_CTE = r"""
split AS (
    SELECT doc_id, coalesce(documents.text, '') AS text,
           regexp_extract_all(coalesce(documents.text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN last_id END AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id,
           strlen(payload) >= 1000 AND page_id < last_id AS is_revisit
    FROM payloads
)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {SPLIT_WORDS_CTE},
numbered AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS position,
           translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS word
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle
    FROM numbered
    WINDOW next_five AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
    QUALIFY position <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH {SPLIT_WORDS_CTE},
numbered AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS position,
           unnest(words) AS word
    FROM split
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM numbered
),
judged AS (
    SELECT *, position + 19 <= n_words
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS repeats
    FROM passages
),
covered AS (
    SELECT doc_id, position, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING)
               AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding] AS components
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER)
           AS rank,
       vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, found.vec_id,
           CAST(list_inner_product(asked.components, found.components) AS BIGINT) AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
QUALIFY rank <= 10
"""
