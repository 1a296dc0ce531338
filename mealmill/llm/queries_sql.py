"""Brute-force DuckDB reference implementations of the corpus queries."""

_LOWER_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

LICENSE_PHRASES = f"""
    WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    runs AS (
        SELECT doc_id, unnest(range(len(words))) AS start,
            unnest([array_to_string(words[i + 1 : i + 4], ' ') || ' ' FOR i IN range(len(words))])
                AS run
        FROM split
    ),
    phrases(phrase, label) AS (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
            ('cc by nc ', 'cc-by-nc')
    ),
    places AS (SELECT doc_id, start, label FROM runs JOIN phrases ON starts_with(run, phrase))
    SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
        min(start) AS first_word, max(start) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (doc_id)
    GROUP BY ALL
"""

TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
        WHERE q.vec_id % 20 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores
    QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP = f"""
    WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
            unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS run
        FROM items
        WHERE size > 0
    ),
    runs AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
            unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS run
        FROM split, (SELECT DISTINCT size FROM windows)
    ),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM runs JOIN windows USING (size, run)
    )
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM split LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, len(words)
"""

SHINGLE_COMPONENTS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1 : i + 3], ' ')
            FOR i IN range(greatest(len(words) - 2, least(len(words), 1)))
        ]) AS shingles
        FROM split
    ),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b
        FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
    FROM sets JOIN reached USING (doc_id)
    GROUP BY ALL
"""

DEDUPLICATED_LINES = r"""
    WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(lines) - 1)) AS start,
            unnest([array_to_string(lines[i : i + 2], chr(10)) FOR i IN range(1, len(lines) - 1)])
                AS run
        FROM split
    ),
    repeats AS (
        SELECT doc_id, start
        FROM windows
        WHERE regexp_matches(run, '[^\x20\x09-\x0D]')
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
    ),
    cuts AS (
        SELECT doc_id, list_distinct(flatten(list(range(start, start + 3)))) AS covered
        FROM repeats
        GROUP BY doc_id
    )
    SELECT doc_id,
        CASE WHEN covered IS NULL THEN text ELSE coalesce(array_to_string(
            [lines[i] FOR i IN range(1, len(lines) + 1) IF NOT list_contains(covered, i)], chr(10)
        ), '') END AS text,
        coalesce(len(covered), 0) AS n_removed_lines
    FROM split LEFT JOIN cuts USING (doc_id)
"""
