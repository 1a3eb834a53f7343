"""Brute-force DuckDB reference queries for the corpus jobs expressible in SQL, used as test oracles."""

_WHITE_SPACE = r"\x20\x09-\x0D"
_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SMALLEST_REACHABLE = """
reachable(id, other) AS (
    SELECT a, a FROM links UNION SELECT id, b FROM reachable JOIN links ON a = other
),
components AS (SELECT id, min(other) AS component FROM reachable GROUP BY id)
"""

DEDUP_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
),
keyed AS (
    SELECT *, {_LOWERED.format(f"regexp_replace(line, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')")} AS line_key
    FROM lines
),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

DEDUP_SUBSTRINGS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^{_WHITE_SPACE}]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 20 AS is_whole, string_agg(word, ' ') OVER ahead AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, position) > 1 AS is_repeat
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

DEDUP_DOCUMENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED.format("text")}, '[^{_WHITE_SPACE}]+') AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY position <= greatest(total - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, two.doc_id AS b FROM sized one JOIN sized two USING (shingle)
    GROUP BY a, b, one.size, two.size HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))
),
{_SMALLEST_REACHABLE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
       component_id = doc_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN components ON id = doc_id
"""

DEDUP_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id AS a, two.vec_id AS b FROM usable one JOIN usable two ON one.vec_id <> two.vec_id
    WHERE list_cosine_similarity(one.vector, two.vector) >= 0.9
),
{_SMALLEST_REACHABLE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, coalesce(component, vec_id) AS component_id,
       component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""
