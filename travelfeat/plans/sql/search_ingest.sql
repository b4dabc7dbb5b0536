-- Valid raw search rows, repeats once.
SELECT DISTINCT * FROM search_contexts
WHERE lob_name IS NOT NULL AND trim(lob_name) <> '' AND minimal_sc IS NOT NULL AND trim(minimal_sc) <> ''
  AND min_visit_start_time IS NOT NULL AND NOT coalesce(hit_counts < 0, false)
