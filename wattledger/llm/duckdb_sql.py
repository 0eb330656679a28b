"""DuckDB versions of the queries that can be expressed in plain SQL."""

SEARCH_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5"""

FIND_EXACT_COPIES = r"""
SELECT doc_id, first_value(doc_id) OVER (w ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
    count(*) OVER w AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW w AS (PARTITION BY content)"""
