-- Share of recent-session city visits on the home city, rounded half up to two places.
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df'),
c AS (
  SELECT uuid, profile_type, home_location, recent_session_cities AS outer_list,
         list_filter(flatten(list_filter(recent_session_cities, lambda s: s IS NOT NULL)),
                     lambda x: x IS NOT NULL AND x <> '') AS cities
  FROM users),
w AS (
  SELECT *, len(list_filter(cities, lambda x: x = home_location)) AS hits, len(cities) AS total FROM c)
SELECT uuid, profile_type, home_location,
  CASE WHEN home_location IS NULL OR outer_list IS NULL OR total = 0 THEN NULL
       WHEN hits = 0 THEN 0.0
       ELSE ((200 * hits + total) // (2 * total)) / 100.0 END AS home_weight
FROM w
