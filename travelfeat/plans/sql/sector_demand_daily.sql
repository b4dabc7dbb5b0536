-- Daily flight demand per sector over the whole feed.
WITH r AS (
  SELECT *, string_split(minimal_sc, '::')[1] AS source,
         CASE WHEN string_split(minimal_sc, '::')[2] = 'DF' THEN max_depth_sc.to_loc.id
              ELSE string_split(minimal_sc, '::')[2] END AS destination
  FROM (SELECT DISTINCT * FROM search_contexts) WHERE lower(lob_name) = 'df')
SELECT date_part, source, destination, count(DISTINCT (uuid, profile_type)) AS n_users, count(*) AS n_rows,
       CAST(sum(hit_counts) AS BIGINT) AS hits, count(*) FILTER (WHERE max_funnel_depth = 5) AS n_booking_depth,
       CAST(coalesce(sum(total_bookings), 0) AS BIGINT) AS bookings
FROM r WHERE source IS NOT NULL AND destination IS NOT NULL AND source <> destination
GROUP BY 1, 2, 3
