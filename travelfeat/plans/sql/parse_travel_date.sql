-- UTC calendar date of the searched travel start; 0 and null are unknown.
SELECT uuid, date_part, max_depth_sc.from_date AS from_date,
  CASE WHEN max_depth_sc.from_date IS NULL OR max_depth_sc.from_date = 0 THEN NULL
       ELSE CAST(make_timestamp(max_depth_sc.from_date * 1000) AS DATE) END AS travel_start
FROM search_contexts
