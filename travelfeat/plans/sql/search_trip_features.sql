-- Trip count, entropies (nats) of sources, destinations and date pairs, and the usual destination tier.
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
tiered AS (
  SELECT t.*, CASE WHEN t.destination IS NULL THEN NULL ELSE coalesce(TRY_CAST(ct.tier AS INTEGER), 3) END AS tier,
         CAST(t.from_date AS VARCHAR) || ':' || CAST(t.to_date AS VARCHAR) AS dates
  FROM trips t LEFT JOIN (SELECT DISTINCT city_code, tier FROM city_tiers) ct ON t.destination = ct.city_code),
vals AS (
  SELECT uuid, profile_type, 'source' AS f, source AS v FROM tiered
  UNION ALL SELECT uuid, profile_type, 'destination', destination FROM tiered
  UNION ALL SELECT uuid, profile_type, 'dates', dates FROM tiered),
counts AS (SELECT uuid, profile_type, f, v, count(*) AS c FROM vals WHERE v IS NOT NULL GROUP BY ALL),
ent AS (
  SELECT uuid, profile_type, f, -sum((c / tot) * ln(c / tot)) AS h
  FROM (SELECT *, CAST(sum(c) OVER (PARTITION BY uuid, profile_type, f) AS DOUBLE) AS tot FROM counts)
  GROUP BY ALL),
tiers AS (
  SELECT uuid, profile_type, first(tier ORDER BY c DESC, tier ASC) AS tier
  FROM (SELECT uuid, profile_type, tier, count(*) AS c FROM tiered WHERE tier IS NOT NULL GROUP BY ALL)
  GROUP BY ALL),
n AS (SELECT uuid, profile_type, count(*) AS n FROM trips GROUP BY ALL),
users AS (SELECT DISTINCT uuid, profile_type FROM flights)
SELECT u.uuid, u.profile_type, n.n AS count_trips_active_search,
       es.h AS entropy_source_active_search, ed.h AS entropy_destination_active_search,
       et.h AS entropy_dates_active_search, tiers.tier AS destination_tier_active_search
FROM users u
LEFT JOIN n USING (uuid, profile_type)
LEFT JOIN (SELECT * FROM ent WHERE f = 'source') es USING (uuid, profile_type)
LEFT JOIN (SELECT * FROM ent WHERE f = 'destination') ed USING (uuid, profile_type)
LEFT JOIN (SELECT * FROM ent WHERE f = 'dates') et USING (uuid, profile_type)
LEFT JOIN tiers USING (uuid, profile_type)
