-- Per snapshot day and profile column: rows, missing rows and missing share.
WITH p AS (SELECT DISTINCT * FROM user_profiles),
m AS (
  SELECT date_part, 'uuid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE uuid IS NULL OR trim(uuid) = '' OR uuid = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'profile_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE profile_type IS NULL OR trim(profile_type) = '' OR profile_type = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'lob' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE lob IS NULL OR trim(lob) = '' OR lob = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'last_searched_lobs' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_searched_lobs IS NULL OR len(last_searched_lobs) = 0) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'home_location' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE home_location IS NULL OR trim(home_location) = '' OR home_location = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'last_activity_city_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_activity_city_id IS NULL OR trim(last_activity_city_id) = '' OR last_activity_city_id = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'last_src_city' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_src_city IS NULL OR trim(last_src_city) = '' OR last_src_city = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'last_searched_recency' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_searched_recency IS NULL) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'last_active_recency' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE last_active_recency IS NULL) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'flavour_device' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE flavour_device IS NULL OR trim(flavour_device) = '' OR flavour_device = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'app_age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE app_age IS NULL) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'common_pax_adult' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE common_pax_adult IS NULL OR trim(common_pax_adult) = '' OR common_pax_adult = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'common_pax_child' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE common_pax_child IS NULL OR trim(common_pax_child) = '' OR common_pax_child = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'common_pax_infant' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE common_pax_infant IS NULL OR trim(common_pax_infant) = '' OR common_pax_infant = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'user_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE user_type IS NULL OR trim(user_type) = '' OR user_type = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'notification_enabled' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE notification_enabled IS NULL OR trim(notification_enabled) = '' OR notification_enabled = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'ap' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ap IS NULL OR isnan(ap)) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'avg_los' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE avg_los IS NULL OR isnan(avg_los)) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'avg_distance' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE avg_distance IS NULL OR isnan(avg_distance)) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'affluence_level' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE affluence_level IS NULL OR trim(affluence_level) = '' OR affluence_level = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'loyalty_tier' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE loyalty_tier IS NULL OR trim(loyalty_tier) = '' OR loyalty_tier = 'NA') AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'is_mobile_verified' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE is_mobile_verified IS NULL) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'session_counts' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE session_counts IS NULL) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'time_spent' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE time_spent IS NULL OR isnan(time_spent)) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'recent_session_cities' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE recent_session_cities IS NULL OR len(recent_session_cities) = 0) AS n_missing FROM p GROUP BY 1
  UNION ALL
  SELECT date_part, 'lob_booking_counts' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE lob_booking_counts IS NULL OR len(lob_booking_counts) = 0) AS n_missing FROM p GROUP BY 1
)
SELECT date_part, column_name, n_rows, n_missing, n_missing / n_rows AS missing_rate FROM m
