-- Every source's smoothed share of every kept term, written out in full and compared directly (DuckDB).
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
vocabulary AS (SELECT lang, term, count(*) AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT document) >= 30),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, in_lang, coalesce(uses, 0) AS uses
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM words GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (uses + 5) // sum(uses + 5) OVER of_source AS share,
        1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER of_source AS lang_share
    FROM counts
    WINDOW of_source AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.share - other.share)) AS value
    FROM shares AS one JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, one.source, other.source AS item FROM sources AS one JOIN sources AS other USING (lang))
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share FROM shares WHERE uses > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
