-- Scoped search rows: personal profiles, 'A::B' contexts, 2026-02-15 <= day < 2026-03-01, repeats once.
WITH scoped AS (
  SELECT DISTINCT * FROM search_contexts
  WHERE date_part >= DATE '2026-02-15' AND date_part < DATE '2026-03-01'
    AND lower(minimal_sc) LIKE '%::%' AND lower(profile_type) = 'personal')
SELECT * FROM scoped
