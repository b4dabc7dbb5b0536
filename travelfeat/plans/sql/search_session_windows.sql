-- Sessions per uuid ending after 30 minutes without a visit.
WITH r AS (SELECT DISTINCT * FROM search_contexts WHERE min_visit_start_time IS NOT NULL),
t AS (SELECT DISTINCT uuid, min_visit_start_time AS t FROM r),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY uuid ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY uuid ORDER BY t) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s FROM t),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY uuid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
j AS (SELECT r.*, s.sid, min(s.t) OVER (PARTITION BY s.uuid, s.sid) AS session_start
      FROM r JOIN s ON r.uuid = s.uuid AND r.min_visit_start_time = s.t)
SELECT uuid, session_start, max(min_visit_start_time) AS last_visit, count(*) AS n_rows,
       count(DISTINCT minimal_sc) AS n_contexts, CAST(sum(hit_counts) AS BIGINT) AS hits
FROM j GROUP BY uuid, session_start
