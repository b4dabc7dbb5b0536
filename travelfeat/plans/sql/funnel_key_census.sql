-- Funnel-map key spellings per lob with row counts, totals and doubled-step counts.
WITH r AS (SELECT lower(lob_name) AS lob, total_funnel_counts AS m FROM (SELECT DISTINCT * FROM search_contexts)),
k AS (SELECT lob, e.key AS funnel_key, e.value AS v FROM (SELECT lob, unnest(map_entries(m)) AS e FROM r)),
kk AS (SELECT lob, funnel_key, count(*) AS n_rows, CAST(sum(v) AS BIGINT) AS total FROM k GROUP BY 1, 2),
pl AS (SELECT lob,
         count(*) FILTER (WHERE list_contains(map_keys(m), 'booking') AND list_contains(map_keys(m), 'acme_booking')) AS n_both_booking,
         count(*) FILTER (WHERE list_contains(map_keys(m), 'listing') AND (list_contains(map_keys(m), 'collections') OR list_contains(map_keys(m), 'COLLECTIONS'))) AS n_both_listing
       FROM r GROUP BY 1)
SELECT kk.lob, kk.funnel_key, kk.n_rows, kk.total, pl.n_both_booking, pl.n_both_listing
FROM kk LEFT JOIN pl ON kk.lob IS NOT DISTINCT FROM pl.lob
