-- Search rows per lob and lead-time bucket of the travel start after the search day.
WITH r AS (
  SELECT lower(lob_name) AS lob, max_depth_sc.from_date AS fd,
         CASE WHEN max_depth_sc.from_date IS NULL OR max_depth_sc.from_date = 0 THEN NULL
              ELSE date_diff('day', date_part, CAST(make_timestamp(max_depth_sc.from_date * 1000) AS DATE)) END AS lead
  FROM (SELECT DISTINCT * FROM search_contexts))
SELECT lob, CASE WHEN fd = 0 THEN -1 WHEN lead < 0 THEN -1 WHEN lead = 0 THEN 0 WHEN lead <= 3 THEN 1
                 WHEN lead <= 7 THEN 2 WHEN lead <= 14 THEN 3 WHEN lead <= 30 THEN 4 WHEN lead <= 60 THEN 5
                 ELSE 6 END AS bucket, count(*) AS n_rows
FROM r GROUP BY 1, 2
