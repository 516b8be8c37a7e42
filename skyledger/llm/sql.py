"""DuckDB reference queries for testing the corpus report columns that SQL can express."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           row_number() OVER () AS row_id
    FROM documents
),
places AS (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
phrases AS (
    SELECT row_id, place,
           word || ' ' || lead(word) OVER in_order AS pair,
           CASE WHEN pair = 'cc by' THEN 'cc-by'
                WHEN pair = 'general public' AND lead(word, 2) OVER in_order = 'license' THEN 'gpl'
                WHEN pair = 'all rights' AND lead(word, 2) OVER in_order = 'reserved'
                THEN 'reserved' END AS label
    FROM places WINDOW in_order AS (PARTITION BY row_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN phrases USING (row_id)
GROUP BY row_id, doc_id, n_words
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""

SOURCE_SIZES = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
"""
