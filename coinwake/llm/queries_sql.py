"""Reference DuckDB SQL for the corpus queries expressible in SQL, written from their specs, not their algorithms."""

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(length: int | str) -> str:
    """Build a SQL expression listing every sliding window of ``length`` over ``words``, each joined by spaces."""
    return f"[array_to_string(words[i : i + {length} - 1], ' ') FOR i IN range(1, len(words) - {length} + 2)]"


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words, least(len(words), 10) AS n FROM benchmark
), wanted AS (
    SELECT item_id, n, unnest({_word_windows_sql("n")}) AS run FROM items WHERE n > 0
), held AS (
    SELECT doc_id, n, unnest({_word_windows_sql("n")}) AS run, unnest(range(len(words) - n + 1)) AS start
    FROM docs, (SELECT DISTINCT n FROM wanted)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM held JOIN wanted USING (n, run))
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads"""

REPEATED_PASSAGES = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
), repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest({_word_windows_sql(50)}) AS run, unnest(range(len(words) - 49)) AS start FROM docs)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256({_TEXT_SQL}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id % 20 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct({_word_windows_sql("least(len(words), 3)")})) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id FROM sets JOIN reached USING (doc_id)
GROUP BY 1, 2"""
