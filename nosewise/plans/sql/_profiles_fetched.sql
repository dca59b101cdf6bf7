-- Clean profile rows with their fetch time.
WITH p AS (
  SELECT *,
    regexp_replace(rating_raw, '^\s+|\s+$', '', 'g') AS r_t,
    regexp_replace(year_raw, '^\s+|\s+$', '', 'g') AS y_t,
    regexp_replace(replace(replace(votes_raw, ',', ''), '.', ''), '^\s+|\s+$', '', 'g') AS v_t
  FROM raw_profiles
),
typed AS (
  SELECT TRY_CAST(scrape_date AS DATE) AS scrape_date, name, brand, category, profile_url,
    CASE WHEN regexp_full_match(y_t, '[+-]?[0-9]+') AND TRY_CAST(y_t AS BIGINT) BETWEEN 1900 AND 2030
         THEN CAST(y_t AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(r_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(r_t AS DOUBLE) BETWEEN 0 AND 5 THEN TRY_CAST(r_t AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(v_t, '[+-]?[0-9]+') THEN TRY_CAST(v_t AS BIGINT) END AS votes,
    COALESCE(lower(regexp_replace(gender_raw, '^\s+|\s+$', '', 'g')), 'unknown') AS gender,
    COALESCE(NULLIF(regexp_replace(fragrance_family, '^\s+|\s+$', '', 'g'), ''), '') AS fragrance_family,
    COALESCE(NULLIF(regexp_replace(main_accords_raw, '^\s+|\s+$', '', 'g'), ''), '') AS main_accords,
    COALESCE(NULLIF(regexp_replace(perfumers, '^\s+|\s+$', '', 'g'), ''), '') AS perfumers,
    COALESCE(NULLIF(regexp_replace(top_notes_raw, '^\s+|\s+$', '', 'g'), ''), '') AS top_notes,
    COALESCE(NULLIF(regexp_replace(middle_notes_raw, '^\s+|\s+$', '', 'g'), ''), '') AS middle_notes,
    COALESCE(NULLIF(regexp_replace(base_notes_raw, '^\s+|\s+$', '', 'g'), ''), '') AS base_notes,
    {counts},
    fetched_at
  FROM p
)
SELECT * FROM typed WHERE rating IS NOT NULL OR votes IS NOT NULL
