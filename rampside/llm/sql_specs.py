"""DuckDB reference queries that define the expected output of some corpus jobs in tests."""

import string

from rampside.llm.text import STOP_WORDS

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_NORMALIZED_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_STOP_WORD_VARIANTS_SQL = ", ".join(
    f"'{w}', '{w.capitalize()}', '{w.upper()}'" for w in sorted(STOP_WORDS)
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
passages AS (
    SELECT item_id, least(len(words), 10) AS size, array_to_string(words[i:i + 9], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS i FROM items)
    WHERE len(words) > 0),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT document, place,
        list(word) OVER (
            PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT document, unnest(words) word, generate_subscripts(words, 1) place FROM texts)),
stretches AS (
    SELECT document, place, size, array_to_string(ahead[:size], ' ') AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM passages)) AS size FROM places)),
hits AS (
    SELECT document, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT document, item_id, unnest(range(place, place + size)) AS hit
        FROM stretches JOIN passages USING (size, passage))
    GROUP BY document)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.document IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.document = hits.document
"""

REMAINING_LINES_SQL = f"""
WITH texts AS (
    SELECT row_number() OVER () AS document, doc_id, string_split(coalesce(text, ''), chr(10)) parts
    FROM documents),
lines AS MATERIALIZED (
    SELECT *,
        translate(trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM (
        SELECT document, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM texts)),
common AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT document) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.key IS NULL), ''))
        AS kept_sha256
FROM lines LEFT JOIN common ON lines.key = common.key
GROUP BY document, doc_id
"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, body,
        regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
places AS (
    SELECT document, place, word,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM (SELECT document, unnest(words) word, generate_subscripts(words, 1) place FROM texts)
    WINDOW along AS (PARTITION BY document ORDER BY place)),
repeated AS (
    SELECT document, place FROM places WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY document, triple) > 1),
repeats AS (
    SELECT document, count(DISTINCT covered) AS n_repeated
    FROM (SELECT document, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY document),
stops AS (
    SELECT document, count(*) AS n_stops FROM places WHERE word IN ({_STOP_WORD_VARIANTS_SQL})
    GROUP BY document),
counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeated, 0) AS n_repeat_words,
        coalesce(n_stops, 0) AS n_stop_words,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[ \t-\r]*[-*•‣◦][ \t-\r]')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t-\r]{{0,3}}$')]) AS n_ellipses,
        len([l FOR l IN lines
            IF regexp_matches(l, '\p{{Lu}}{{2}}') AND NOT regexp_matches(l, '\p{{Ll}}')]) n_shouted
    FROM texts LEFT JOIN repeats USING (document) LEFT JOIN stops USING (document)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'n_words', NULL),
        if(2 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
        if(20 * n_stop_words < greatest(n_words, 1), 'stop_word_ratio', NULL),
        if(2 * n_dup_lines > n_lines, 'dup_line_ratio', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_line_ratio', NULL),
        if(2 * n_shouted > n_lines, 'shouted_line_ratio', NULL)) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept,
    failed_rules
FROM judged
"""
