"""DuckDB reference queries over the same tables, for the corpus queries that can be expressed in SQL."""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
terms AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM terms GROUP BY ALL),
cells AS (
    SELECT lang, source, term, coalesce(counts.n, 0)::HUGEINT AS n, kept.n::HUGEINT AS lang_n
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000 * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + 10 * (place // 8), 10))::BIGINT >> (35 - 5 * (place % 8))) & 31)]
        FOR place IN range(32)], '') AS payload_digest,
    if(original IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
    if(original IS DISTINCT FROM page_id, original, NULL) AS refers_to
FROM payloads"""
