-- Funnel page views and booked flag per scoped row.
WITH scoped AS (
  SELECT DISTINCT * FROM search_contexts
  WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01'
    AND lower(minimal_sc) LIKE '%::%' AND lower(profile_type) = 'personal')
SELECT uuid, profile_type, lower(lob_name) AS lob, date_part, minimal_sc, min_visit_start_time,
  CAST(coalesce(total_funnel_counts['listing'], total_funnel_counts['collections'], total_funnel_counts['COLLECTIONS'], 0) AS BIGINT) AS listing_pageviews,
  CAST(coalesce(total_funnel_counts['review'], 0) + coalesce(total_funnel_counts['traveller'], 0) AS BIGINT) AS review_pageviews,
  CAST(coalesce(total_funnel_counts['payment'], 0) + coalesce(total_funnel_counts['seatmap'], total_funnel_counts['ancillary'], total_funnel_counts['roomSelection'], 0) AS BIGINT) AS pre_booking_pageviews,
  CAST(coalesce(total_funnel_counts['acme_booking'], total_funnel_counts['booking'], 0) AS BIGINT) AS booking_pageviews,
  CASE WHEN total_bookings > 0 THEN 1 ELSE 0 END AS if_booked
FROM scoped
