"""Brute-force DuckDB reference implementations of two corpus queries, used by the tests."""

_COMPONENTS_CTE = """
reach(id, root) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.other, reach.root FROM reach JOIN links USING (id) WHERE reach.root < links.other
),
components AS (SELECT id, min(root) AS component_id FROM reach GROUP BY id)"""

TEXT_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([
        array_to_string(words[place:place + 2], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM words WHERE len(words) > 0
),
nodes AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
),{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b
        ON a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),{_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""
