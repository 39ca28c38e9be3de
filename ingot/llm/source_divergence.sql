-- How far the sources of each language diverge in their words, and each source's most typical terms.
WITH docs AS (
  SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT n, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT n) >= 10),
kept_sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
source_groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS c FROM words JOIN kept USING (lang, term) GROUP BY ALL),
every AS (
  SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c
  FROM source_groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
  SELECT *, 1 + (1000000000 * (c + 2)) // ((sum(c) OVER (PARTITION BY lang, source))::BIGINT + 2 * v) AS p
  FROM every JOIN kept_sizes USING (lang)),
averages AS (
  SELECT lang, term, 1 + (1000000000 * (c + 2)) // ((sum(c) OVER (PARTITION BY lang))::BIGINT + 2 * v) AS q
  FROM (SELECT lang, term, sum(c)::BIGINT AS c FROM every GROUP BY ALL) JOIN kept_sizes USING (lang)),
distances AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p))::BIGINT AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM source_groups a JOIN source_groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source),
typical AS (
  SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q)) // (p + q) AS value
  FROM shares JOIN averages USING (lang, term) WHERE c > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM typical))
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 10
