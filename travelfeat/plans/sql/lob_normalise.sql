-- Twelve-code lob per search row, generic labels resolved by destination country.
SELECT uuid, lob_name, max_depth_sc.to_loc.country_code AS country_code,
  CASE WHEN lower(lob_name) = 'hol' THEN CASE WHEN max_depth_sc.to_loc.country_code IS NOT NULL AND max_depth_sc.to_loc.country_code <> 'IN' THEN 'ihld' ELSE 'dhld' END
       WHEN lower(lob_name) = 'hotels' THEN CASE WHEN max_depth_sc.to_loc.country_code IS NOT NULL AND max_depth_sc.to_loc.country_code <> 'IN' THEN 'ih' ELSE 'dh' END
       WHEN lower(lob_name) = 'flights' THEN CASE WHEN max_depth_sc.to_loc.country_code IS NOT NULL AND max_depth_sc.to_loc.country_code <> 'IN' THEN 'if' ELSE 'df' END
       ELSE CASE WHEN lower(lob_name) LIKE '%cab%' THEN 'cabs' WHEN lower(lob_name) = 'dom hld' THEN 'dhld'
       WHEN lower(lob_name) = 'intl hld' THEN 'ihld' WHEN lower(lob_name) = 'intl htl' THEN 'ih'
       WHEN lower(lob_name) = 'intl flt' THEN 'if' WHEN lower(lob_name) = 'dom htl' THEN 'dh'
       WHEN lower(lob_name) = 'dom flt' THEN 'df' WHEN lower(lob_name) LIKE '%acme%' THEN 'acme'
       WHEN lower(lob_name) = 'rail' THEN 'rails' WHEN lower(lob_name) LIKE '%bus%' THEN 'bus'
       ELSE lower(lob_name) END END AS lob
FROM search_contexts
