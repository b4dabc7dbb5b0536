-- Days from the run date to each open trip's start and its lead-time bucket, per cohort user.
WITH scoped AS (
  SELECT DISTINCT * FROM search_contexts
  WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01'
    AND lower(minimal_sc) LIKE '%::%' AND lower(profile_type) = 'personal'),
split AS (
  SELECT *, string_split(minimal_sc, '::')[1] AS source,
         CASE WHEN string_split(minimal_sc, '::')[2] = 'DF' THEN max_depth_sc.to_loc.id
              ELSE string_split(minimal_sc, '::')[2] END AS destination,
         max_depth_sc.pax_adult AS pax_adult, max_depth_sc.pax_child AS pax_child,
         max_depth_sc.from_date AS from_date, max_depth_sc.to_date AS to_date,
         max_depth_sc.journey_type AS journey_type,
         CAST(coalesce(total_funnel_counts['listing'], total_funnel_counts['collections'], total_funnel_counts['COLLECTIONS'], 0) AS BIGINT) AS listing_pageviews,
         CAST(coalesce(total_funnel_counts['review'], 0) + coalesce(total_funnel_counts['traveller'], 0) AS BIGINT) AS review_pageviews,
         CAST(coalesce(total_funnel_counts['payment'], 0) + coalesce(total_funnel_counts['seatmap'], total_funnel_counts['ancillary'], total_funnel_counts['roomSelection'], 0) AS BIGINT) AS pre_booking_pageviews,
         CAST(coalesce(total_funnel_counts['acme_booking'], total_funnel_counts['booking'], 0) AS BIGINT) AS booking_pageviews,
         CASE WHEN total_bookings > 0 THEN 1 ELSE 0 END AS if_booked
  FROM scoped WHERE lower(lob_name) = 'df'),
flights AS (SELECT * FROM split WHERE source IS NOT NULL AND destination IS NOT NULL AND source <> destination),
flagged AS (
  SELECT *,
    max(if_booked) OVER (PARTITION BY uuid, source, destination ORDER BY min_visit_start_time ASC NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS if_booked_sector,
    max(if_booked) OVER (PARTITION BY uuid, source, destination, pax_adult, pax_child, from_date, to_date,
                         journey_type, min_visit_start_time) AS if_booked_sc
  FROM flights),
rollup AS (
  SELECT uuid, profile_type, source, destination, pax_adult, pax_child, from_date, to_date, journey_type,
         if_booked_sc, if_booked_sector, CAST(sum(hit_counts) AS BIGINT) AS hit_counts,
         max(max_funnel_depth) AS max_funnel_depth,
         CAST(sum(listing_pageviews) AS BIGINT) AS listing_pageviews, CAST(sum(review_pageviews) AS BIGINT) AS review_pageviews,
         CAST(sum(pre_booking_pageviews) AS BIGINT) AS pre_booking_pageviews, CAST(sum(booking_pageviews) AS BIGINT) AS booking_pageviews,
         min(min_visit_start_time) AS first_visit
  FROM flagged
  GROUP BY uuid, profile_type, source, destination, pax_adult, pax_child, from_date, to_date, journey_type,
           if_booked_sc, if_booked_sector),
filled AS (
  SELECT uuid, profile_type, source, destination, pax_adult, pax_child,
         coalesce(from_date, 0) AS from_date, coalesce(to_date, 0) AS to_date, coalesce(journey_type, 'ow') AS journey_type,
         coalesce(hit_counts, 0) AS hit_counts, coalesce(max_funnel_depth, 0) AS max_funnel_depth, if_booked_sector,
         listing_pageviews, review_pageviews, pre_booking_pageviews, booking_pageviews, first_visit
  FROM rollup WHERE if_booked_sc = 0),
trips AS (
  SELECT uuid, profile_type, source, destination, pax_adult, pax_child, from_date, to_date, journey_type,
         CAST(sum(hit_counts) AS BIGINT) AS hit_counts, max(max_funnel_depth) AS funnel_depth,
         max(if_booked_sector) AS if_booked_sector,
         CAST(sum(listing_pageviews) AS BIGINT) AS listing_pageviews, CAST(sum(review_pageviews) AS BIGINT) AS review_pageviews,
         CAST(sum(pre_booking_pageviews) AS BIGINT) AS pre_booking_pageviews, CAST(sum(booking_pageviews) AS BIGINT) AS booking_pageviews,
         min(first_visit) AS first_visit
  FROM filled
  GROUP BY uuid, profile_type, source, destination, pax_adult, pax_child, from_date, to_date, journey_type),
users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df'),
u AS (SELECT DISTINCT uuid, profile_type FROM users),
j AS (
  SELECT u.uuid, u.profile_type, t.source, t.destination, t.from_date, t.to_date,
         CASE WHEN t.from_date IS NULL OR t.from_date = 0 THEN NULL
              ELSE CAST(date_diff('day', DATE '2026-03-01', CAST(make_timestamp(t.from_date * 1000) AS DATE)) AS INTEGER) END AS search_ap
  FROM u LEFT JOIN trips t USING (uuid, profile_type))
SELECT *, CASE WHEN from_date = 0 THEN -1 WHEN search_ap < 0 THEN -1 WHEN search_ap = 0 THEN 0
               WHEN search_ap <= 3 THEN 1 WHEN search_ap <= 7 THEN 2 WHEN search_ap <= 14 THEN 3
               WHEN search_ap <= 30 THEN 4 WHEN search_ap <= 60 THEN 5 ELSE 6 END AS search_ap_window
FROM j
