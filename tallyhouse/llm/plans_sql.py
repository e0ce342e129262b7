"""DuckDB reference queries for the exact corpus plans, using explicit sliding windows. Tests compare the results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BASE_COUNTS = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS phrase
    FROM placed QUALIFY place >= 3
), repeated AS (
    SELECT doc_id, count(DISTINCT place - back) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(back)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeated USING (doc_id)
"""

BENCHMARK_HITS = f"""
WITH docs AS (
    SELECT doc_id, {_TERMS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_TERMS} AS words, least(len(words), 10) AS width FROM benchmark
), wanted AS (
    SELECT item_id, width, words[first : first + width - 1] AS phrase
    FROM items, range(1, len(words) - width + 2) AS firsts(first) WHERE width > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, width, latest[-width:] AS phrase
    FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 9 PRECEDING) AS latest FROM placed),
         (SELECT DISTINCT width FROM wanted)
    WHERE place >= width
), hits AS (
    SELECT doc_id, count(DISTINCT place - back) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM windows JOIN wanted USING (width, phrase), range(width) AS steps(back)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS phrase FROM placed
), judged AS (
    SELECT *, place >= 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated FROM windows
), marked AS (
    SELECT doc_id, word, place,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place DESC ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
