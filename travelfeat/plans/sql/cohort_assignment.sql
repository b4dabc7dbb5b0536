-- Cohort '<booking history>_<search state>' per uuid at the run date.
WITH ids AS (SELECT uuid FROM search_contexts UNION SELECT uuid FROM bookings UNION SELECT uuid FROM user_profiles),
b AS (SELECT DISTINCT uuid FROM bookings WHERE upper(trim(status)) = 'CONFIRMED' AND booked_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
s1 AS (SELECT DISTINCT uuid FROM search_contexts WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01'),
s2 AS (SELECT DISTINCT uuid FROM search_contexts WHERE date_part >= DATE '2025-09-01' AND date_part < DATE '2026-02-15'),
f AS (
  SELECT ids.uuid, CASE WHEN b.uuid IS NOT NULL THEN 1 ELSE 0 END AS has_booking,
         CASE WHEN s1.uuid IS NOT NULL THEN 1 WHEN s2.uuid IS NOT NULL THEN 2 ELSE 0 END AS search_state
  FROM ids LEFT JOIN b USING (uuid) LEFT JOIN s1 USING (uuid) LEFT JOIN s2 USING (uuid)
  WHERE ids.uuid IS NOT NULL)
SELECT uuid, has_booking, search_state, CAST(has_booking AS VARCHAR) || '_' || CAST(search_state AS VARCHAR) AS cohort FROM f
