WITH dates AS (
  SELECT (DATE '2026-03-01' - 7 * k::INT)::DATE AS d FROM range(0, 60) t(k)
  WHERE DATE '2026-03-01' - 7 * k::INT > (SELECT min(date_part) FROM search_contexts)
), users AS (
  SELECT uuid FROM search_contexts UNION SELECT uuid FROM bookings UNION SELECT uuid FROM user_profiles
), booked AS (
  SELECT uuid, min(booked_at) AS t FROM bookings WHERE upper(trim(status)) = 'CONFIRMED' GROUP BY 1
), searched AS (
  SELECT uuid, d, max(date_part) AS last FROM search_contexts JOIN dates ON date_part < d GROUP BY ALL
), cohorts AS (
  SELECT uuid, d, CASE WHEN b.t < d THEN '1_' ELSE '0_' END
    || CASE WHEN s.last >= d - 14 THEN '1' WHEN s.last >= d - INTERVAL 6 MONTH THEN '2' ELSE '0' END AS cohort
  FROM users CROSS JOIN dates LEFT JOIN booked b USING (uuid) LEFT JOIN searched s USING (uuid, d) WHERE uuid IS NOT NULL
)
SELECT n.d AS run_date, p.cohort AS cohort_before, n.cohort, count(*) AS users
FROM cohorts n JOIN cohorts p ON n.uuid = p.uuid AND p.d = n.d - 7 GROUP BY ALL
