"""Reference implementations of the corpus jobs in DuckDB SQL.

Queries named ``..._BASE`` return only the columns that do not depend on a rule set or a model.
"""

_CASE_TRANSLATION_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), {_CASE_TRANSLATION_ARGS})"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Sliding window of ``{width}`` words at each position in ``texts``. Slicing would be quadratic.
_WORD_WINDOWS_SQL = """
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING
    ) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
"""

LICENSE_STATEMENTS_BASE = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
phrases(label, words) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']), ('cc-by-nc', ['cc', 'by', 'nc'])
),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
found AS (
    SELECT doc_id, label, place
    FROM places JOIN phrases p ON word = p.words[1] JOIN texts t USING (doc_id)
    WHERE t.words[place + 1 : place + len(p.words)] = p.words
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS_BASE = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASE_TRANSLATION_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

DOCUMENT_QUALITY_BASE = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})]
            AS lines
    FROM documents
),
ahead AS ({_WORD_WINDOWS_SQL.format(width=8)}),
windows AS (
    SELECT doc_id, place, array_to_string(words, ' ') AS run FROM ahead WHERE len(words) = 8
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i + 1 : i + 13], ' ')
            FOR i IN range(greatest(len(words) - 12, 1))]) AS run
    FROM (SELECT item_id, {_NORMALIZED_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
ahead AS MATERIALIZED ({_WORD_WINDOWS_SQL.format(width=13)}),
runs AS (
    SELECT doc_id, size, place, array_to_string(words[:size], ' ') AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM ahead)
    WHERE len(words) >= size
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (size, run)
),
item_sets AS (
    SELECT DISTINCT item_id, least(len(words), 5) AS width, len(words) - width + 1 AS span,
        list_distinct([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(span)]) AS members
    FROM (SELECT item_id, {_NORMALIZED_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
shingles AS (
    SELECT doc_id, place, array_to_string(words[:width], ' ') AS shingle
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_sets)) AS width FROM ahead)
    WHERE len(words) >= width
),
shared AS MATERIALIZED (
    FROM (SELECT item_id, span, len(members) AS n, unnest(members) AS shingle FROM item_sets)
    JOIN shingles USING (shingle)
),
stretches AS (
    SELECT doc_id, item_id, count(DISTINCT y.shingle) / x.n AS containment
    FROM shared x JOIN shared y USING (doc_id, item_id)
    WHERE y.place - x.place BETWEEN 0 AND x.span - 1 GROUP BY doc_id, item_id, x.n, x.place
),
contained AS (
    SELECT doc_id, count(DISTINCT item_id) AS n, max(containment) AS best
    FROM stretches WHERE containment >= 0.75 GROUP BY doc_id
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(any_value(n), 0) AS n_contained, any_value(best) AS max_containment
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
),
ahead AS ({_WORD_WINDOWS_SQL.format(width=5)}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words, ' ') AS shingle
    FROM ahead WHERE len(words) = 5 OR place = 0
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE a != b GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
