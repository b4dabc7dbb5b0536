-- Ten most-searched sectors per lob in the two weeks before the run date.
WITH r AS (
  SELECT lower(lob_name) AS lob, string_split(minimal_sc, '::')[1] AS source, string_split(minimal_sc, '::')[2] AS destination,
         hit_counts, uuid
  FROM (SELECT DISTINCT * FROM search_contexts WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01')
  WHERE lob_name IS NOT NULL AND minimal_sc LIKE '%::%'),
s AS (SELECT lob, source, destination, CAST(coalesce(sum(hit_counts), 0) AS BIGINT) AS hits, count(DISTINCT uuid) AS users
      FROM r GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY lob ORDER BY hits DESC, source ASC, destination ASC) AS rank FROM s)
SELECT lob, CAST(rank AS INTEGER) AS rank, source, destination, hits, users FROM k WHERE rank <= 10
