-- Population variance of each family column and whether it is kept.
WITH fam AS ({family_one_hot}),
v AS (SELECT "column", (CAST(ones AS DOUBLE) / rows) * (1.0 - CAST(ones AS DOUBLE) / rows) AS variance FROM fam)
SELECT "column", variance, (variance > 0.01) OR (max(CASE WHEN variance > 0.01 THEN 1 ELSE 0 END) OVER () = 0) AS kept FROM v
