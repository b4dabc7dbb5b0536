WITH versions AS (
    SELECT DISTINCT * FROM user_profiles WHERE date_part IN (DATE '2026-02-26', DATE '2026-03-01')),
valued AS (
    SELECT date_part, unnest(['app_age', 'last_active_recency', 'last_searched_recency', 'session_counts']) AS column_name,
           unnest([app_age, last_active_recency, last_searched_recency, session_counts]) AS v
    FROM versions),
binned AS (
    SELECT date_part, column_name,
           CASE WHEN v IS NULL THEN -2 WHEN v < 0 THEN -1 WHEN v < 1 THEN 0 WHEN v < 7 THEN 1
                WHEN v < 30 THEN 7 WHEN v < 90 THEN 30 WHEN v < 365 THEN 90 ELSE 365 END AS bin
    FROM valued),
totals AS (
    SELECT count(*) FILTER (date_part = DATE '2026-02-26') AS base, count(*) FILTER (date_part = DATE '2026-03-01') AS compared
    FROM versions),
shares AS (
    SELECT column_name, bin,
           count(*) FILTER (date_part = DATE '2026-02-26') / any_value(base) AS b,
           count(*) FILTER (date_part = DATE '2026-03-01') / any_value(compared) AS c
    FROM binned, totals GROUP BY column_name, bin),
filled AS (
    SELECT column_name, CASE WHEN b = 0 THEN 0.0001 ELSE b END AS b, CASE WHEN c = 0 THEN 0.0001 ELSE c END AS c FROM shares)
SELECT column_name, sum((c - b) * ln(c / b)) AS psi FROM filled GROUP BY column_name
