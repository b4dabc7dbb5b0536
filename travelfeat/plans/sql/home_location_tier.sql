-- Home town and home tier per cohort row, fanned out over the mapper's pairs.
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df'),
m AS (SELECT DISTINCT "city___locus_city_code___NA___P1D___v1" AS home_location,
             "city___country_code___NA___P1D___v1" AS country_code FROM city_countries),
t AS (SELECT DISTINCT city_code, tier FROM city_tiers)
SELECT u.uuid, u.profile_type, u.home_location, m.country_code,
  CASE WHEN t.tier = '1' THEN u.home_location
       WHEN m.country_code IS NOT NULL AND m.country_code <> 'IN' THEN 'INTL' ELSE 'IN-OTHERS' END AS home_town,
  CASE WHEN t.tier IN ('1', '2') THEN t.tier
       WHEN m.country_code IS NOT NULL AND m.country_code <> 'IN' THEN 'INTL' ELSE '3' END AS home_tier
FROM users u LEFT JOIN m ON u.home_location = m.home_location LEFT JOIN t ON u.home_location = t.city_code
