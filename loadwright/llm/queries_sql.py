"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORDS_AFTER_SUBSTRING_DEDUP = f"""
    WITH split AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ),
    counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM windows),
    judged AS (
        SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_LOWER.format(text="text"))} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
        FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM split WHERE words != [])
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = f"""
    WITH rules(listed_host, listed_path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ),
    parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS part FROM pages),
    urls AS (
        SELECT row_number() OVER () AS n, page_id, {_LOWER.format(text="part.h")} AS host, part.p AS path FROM parts
    )
    SELECT page_id, host, path, listed_host || listed_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || listed_host) AND starts_with(path, listed_path)
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND v.vec_id != q.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20
"""
