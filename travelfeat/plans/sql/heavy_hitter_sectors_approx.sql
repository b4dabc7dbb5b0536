-- Sectors holding at least 1% of all hits.
WITH r AS (SELECT string_split(minimal_sc, '::')[1] AS source, string_split(minimal_sc, '::')[2] AS destination, hit_counts
           FROM search_contexts WHERE hit_counts IS NOT NULL AND minimal_sc LIKE '%::%'),
s AS (SELECT source, destination, CAST(sum(hit_counts) AS BIGINT) AS approx_hits FROM r GROUP BY 1, 2)
SELECT * FROM s WHERE approx_hits >= 0.01 * (SELECT sum(hit_counts) FROM r)
