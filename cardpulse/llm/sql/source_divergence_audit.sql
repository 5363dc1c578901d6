-- Every source gets a share for every kept term of its language, and sources are compared term by term.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS lang_share
    FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, lang_share, count(doc) AS n,
        1 + 1000000000::HUGEINT * (count(doc) + 5) // sum(count(doc) + 5) OVER (PARTITION BY lang, source) AS share
    FROM sources JOIN kept USING (lang) LEFT JOIN words USING (lang, source, term)
    GROUP BY lang, source, term, lang_share
), distances AS (
    SELECT lang, own.source, other.source AS item, sum(abs(own.share - other.share)) AS distance
    FROM shares own JOIN shares other USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (share - lang_share)::BIGINT FROM shares WHERE n > 0 AND share > lang_share
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
