-- Recency ladder, default fills, numeric text as int and clamped travel habits.
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df')
SELECT uuid, profile_type, CAST(coalesce(last_searched_recency, last_active_recency, 1681) AS INTEGER) AS recency,
  coalesce(flavour_device, 'desktop/pwa') AS flavour_device, CAST(coalesce(app_age, -1) AS INTEGER) AS app_age,
  CASE WHEN regexp_matches(trim(common_pax_adult), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(common_pax_adult), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS common_pax_adult,
  CASE WHEN regexp_matches(trim(common_pax_child), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(common_pax_child), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS common_pax_child,
  CASE WHEN regexp_matches(trim(common_pax_infant), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(common_pax_infant), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS common_pax_infant,
  CASE WHEN regexp_matches(trim(user_type), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(user_type), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS user_type,
  CASE WHEN regexp_matches(trim(notification_enabled), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(notification_enabled), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS notification_enabled,
  CASE WHEN ap IS NULL OR isnan(ap) THEN 0.0 WHEN ap < 0 THEN 0.0 ELSE ap END AS ap,
  CASE WHEN avg_los IS NULL OR isnan(avg_los) OR avg_los < 0 THEN 0.0 ELSE avg_los END AS avg_los,
  CASE WHEN avg_distance IS NULL OR isnan(avg_distance) THEN 0.0 ELSE avg_distance END AS avg_distance
FROM users
