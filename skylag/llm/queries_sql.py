"""Brute-force reference implementations of the `queries` that can be expressed in SQL."""

_REACHABLE_CTE = """
    reachable(id, root) AS (
        SELECT id, id FROM items
        UNION SELECT links.id, root FROM links JOIN reachable ON links.other = reachable.id),
    components AS (SELECT id, min(root) AS component_id FROM reachable GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT id, concat_ws(' ', word, successor) AS shingle
        FROM (SELECT id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS successor
            FROM split)
        WHERE successor IS NOT NULL OR n = 1),
    items AS (
        SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
    shared AS (
        SELECT a.id, b.id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT shared.id, other
        FROM shared JOIN items a ON a.id = shared.id JOIN items b ON b.id = other
        WHERE 100 * common >= 80 * (a.size + b.size - common)),
    {_REACHABLE_CTE}
    SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
    FROM items JOIN components USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM items
        WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
            AND len(list_filter(v, lambda x: x <> 0)) > 0),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.98),
    {_REACHABLE_CTE}
    SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
    FROM components LEFT JOIN links USING (id) GROUP BY id, component_id"""
