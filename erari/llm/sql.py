"""DuckDB reference SQL that defines the expected results of some corpus queries, independent of their implementation."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS node, doc_id, {_WORDS_EXPR} AS words
    FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
          FROM documents)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, unnest([array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))])
                          AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY node),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.node AS one, b.node AS other, count(*) AS shared
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.node <> b.node GROUP BY ALL)
    JOIN sizes a ON a.node = one JOIN sizes b ON b.node = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reachable(node, reached) AS (
    SELECT node, node FROM texts
    UNION
    SELECT node, other FROM reachable JOIN links ON one = reached
)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, min(other.doc_id) AS component_id, count(*) AS component_size,
       min(reached) = own.node AS kept
FROM texts own JOIN reachable USING (node) LEFT JOIN sizes USING (node) JOIN texts other ON other.node = reached
GROUP BY own.node, own.doc_id, size
"""

COLLOCATIONS = r"""
WITH
pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
                 )) AS piece
          FROM documents)
),
frequent AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces))
    GROUP BY ALL HAVING count(*) >= 100
),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
contained AS (
    SELECT lang, words[start:start + size - 1] AS words, max(f) AS longer_f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM (SELECT *, unnest(range(2, len(words))) AS size FROM frequent))
    GROUP BY ALL
),
weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, one.f AS l, other.f AS r, CAST(n AS BIGINT) AS n,
           CAST(1000 * n * c.f // (CAST(one.f AS HUGEINT) * other.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut
          FROM frequent LEFT JOIN contained USING (lang, words) WHERE coalesce(longer_f, 0) < f) c
    JOIN frequent one ON one.lang = c.lang AND one.words = c.words[1:cut]
    JOIN frequent other ON other.lang = c.lang AND other.words = c.words[cut + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
