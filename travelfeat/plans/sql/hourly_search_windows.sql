-- Rows, users and hits per lob in one-hour windows of visit time.
SELECT date_trunc('hour', min_visit_start_time) AS window_start,
       date_trunc('hour', min_visit_start_time) + INTERVAL 1 HOUR AS window_end,
       lower(lob_name) AS lob, count(*) AS n_rows, count(DISTINCT uuid) AS n_users, CAST(sum(hit_counts) AS BIGINT) AS hits
FROM (SELECT DISTINCT * FROM search_contexts) WHERE min_visit_start_time IS NOT NULL GROUP BY 1, 2, 3
