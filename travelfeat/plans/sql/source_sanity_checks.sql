-- Daily health of the search feed.
WITH d AS (SELECT date_part, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM search_contexts) GROUP BY 1),
u AS (SELECT date_part, count(*) AS n_users, max(n) AS max_user_rows
      FROM (SELECT date_part, uuid, count(*) AS n FROM search_contexts GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT date_part, count(*) AS n_rows,
             count(*) FILTER (WHERE min_visit_start_time IS NULL) AS n_null_visit,
             count(*) FILTER (WHERE CAST(min_visit_start_time AS DATE) < date_part) AS n_late,
             count(*) FILTER (WHERE lob_name IS NULL) AS n_null_lob,
             count(*) FILTER (WHERE minimal_sc IS NULL) AS n_null_context
      FROM search_contexts GROUP BY 1)
SELECT a.date_part, a.n_rows, a.n_rows - d.n_distinct AS n_repeats, a.n_null_visit, a.n_late, a.n_null_lob,
       a.n_null_context, u.n_users, u.max_user_rows
FROM a JOIN d USING (date_part) JOIN u USING (date_part)
