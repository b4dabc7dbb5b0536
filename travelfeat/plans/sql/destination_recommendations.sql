WITH flights AS (
  -- Flight contexts split into source and destination ('DF' resolved to the searched city).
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
  flights AS (SELECT * FROM split WHERE source IS NOT NULL AND destination IS NOT NULL AND source <> destination)
  SELECT uuid, profile_type, date_part, minimal_sc, min_visit_start_time, source, destination FROM flights
), d AS (
  SELECT DISTINCT uuid, profile_type, destination FROM flights
), shared AS (
  SELECT a.destination AS own, b.destination AS other, count(*) AS users
  FROM d a JOIN d b USING (uuid, profile_type) WHERE a.destination <> b.destination GROUP BY ALL
), scores AS (
  SELECT d.uuid, d.profile_type, s.other AS destination, sum(s.users)::BIGINT AS score
  FROM d JOIN shared s ON d.destination = s.own GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uuid, profile_type ORDER BY score DESC, destination)::INT AS rank
  FROM scores ANTI JOIN d USING (uuid, profile_type, destination)
)
SELECT uuid, profile_type, rank, destination, score FROM ranked WHERE rank <= 10
