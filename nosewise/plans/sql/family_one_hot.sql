-- One-hot family columns, the categories each covers and how many rows each marks.
WITH m AS ({merge_snapshots}),
c AS (SELECT CASE WHEN fragrance_family IS NULL OR fragrance_family = '' THEN 'unknown' ELSE fragrance_family END AS category,
             count(*) AS n FROM m GROUP BY ALL),
g AS (SELECT 'fam_' || replace(lower(category), ' ', '_') AS "column", list_sort(list(category)) AS categories, sum(n) AS ones
      FROM c GROUP BY ALL)
SELECT "column", categories, CAST(ones AS BIGINT) AS ones, CAST(sum(ones) OVER () AS BIGINT) AS rows FROM g
