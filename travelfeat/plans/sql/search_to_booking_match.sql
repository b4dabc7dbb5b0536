-- Searches of the same user and sector in the two weeks before each confirmed booking.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at) AS rn FROM bookings) WHERE rn = 1),
c AS (SELECT booking_id, uuid, source_city, destination_city, booked_at FROM b
      WHERE upper(trim(status)) = 'CONFIRMED' AND source_city IS NOT NULL AND destination_city IS NOT NULL),
s AS (SELECT DISTINCT * FROM search_contexts),
m AS (SELECT c.booking_id, s.min_visit_start_time, s.minimal_sc, s.lob_name, s.date_part, s.profile_type,
             s.max_funnel_depth, s.hit_counts, s.total_bookings, s.total_funnel_counts, s.max_depth_sc
      FROM c JOIN s ON s.uuid = c.uuid AND string_split(s.minimal_sc, '::')[1] = c.source_city
                   AND string_split(s.minimal_sc, '::')[2] = c.destination_city
                   AND s.min_visit_start_time >= c.booked_at - INTERVAL 14 DAY
                   AND s.min_visit_start_time <= c.booked_at),
agg AS (SELECT booking_id, count(*) AS n, min(min_visit_start_time) AS first_search FROM m GROUP BY 1)
SELECT c.booking_id, c.uuid, CASE WHEN coalesce(agg.n, 0) > 0 THEN 1 ELSE 0 END AS searched,
       coalesce(agg.n, 0) AS n_searches, agg.first_search
FROM c LEFT JOIN agg USING (booking_id)
