-- One 0/1 column per lob code: searched lately (null when unknown).
WITH users AS (SELECT DISTINCT * FROM user_profiles WHERE date_part = DATE '2026-03-01' AND lob = 'df')
SELECT uuid, profile_type
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'df') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_df
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'dh') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_dh
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'if') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_if
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'ih') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_ih
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'bus') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_bus
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'cabs') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_cabs
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'dhld') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_dhld
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'ihld') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_ihld
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'visa') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_visa
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'acme') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_acme
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'metro') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_metro
  , CAST(CASE WHEN last_searched_lobs IS NULL THEN NULL WHEN list_contains(last_searched_lobs, 'rails') THEN 1
         WHEN len(list_filter(last_searched_lobs, lambda x: x IS NULL)) > 0 THEN NULL ELSE 0 END AS BIGINT) AS if_last_searched_rails
FROM users
