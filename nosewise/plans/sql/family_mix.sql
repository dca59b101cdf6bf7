-- Products per family from each product's first family row; past the top eight summed as Other.
WITH m AS ({merge_snapshots}),
first AS (SELECT name, brand, arg_min(fragrance_family, (scrape_date, country <> 'USA', fragrance_family)) AS family
          FROM m WHERE fragrance_family IS NOT NULL AND fragrance_family <> '' GROUP BY ALL),
c AS (SELECT family, count(*) AS n FROM first GROUP BY ALL),
r AS (SELECT family, n, row_number() OVER (ORDER BY n DESC, family COLLATE "C") AS rk, count(*) OVER () AS nf FROM c),
g AS (SELECT CASE WHEN nf > 8 AND rk > 8 THEN 'Other' ELSE family END AS family,
             CASE WHEN nf > 8 AND rk > 8 THEN 9 ELSE rk END AS rank, sum(n) AS n FROM r GROUP BY ALL)
SELECT CAST(rank AS INTEGER) AS rank, family, CAST(n AS BIGINT) AS n_products, n / sum(n) OVER () AS share FROM g ORDER BY rank
