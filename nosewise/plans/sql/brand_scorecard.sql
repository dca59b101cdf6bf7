-- One line per brand: origin, products, rating, polarisation and unit prices per market.
WITH prod AS ({_products}),
pf AS ({_price_facts}),
rf AS ({_profile_facts}),
b AS (SELECT brand, count(*) AS n_products FROM prod GROUP BY brand),
r AS (SELECT brand, avg(rating) AS mean_rating,
             avg(CASE WHEN (votes_love + votes_like + votes_ok + votes_dislike + votes_hate) > 0
                      THEN (votes_love - votes_hate) / (votes_love + votes_like + votes_ok + votes_dislike + votes_hate) END) AS mean_polarisation
      FROM rf GROUP BY brand),
p AS (SELECT brand, avg(price_per_ml) FILTER (WHERE country = 'USA') AS mean_ppm_usa,
             avg(price_per_ml) FILTER (WHERE country = 'UAE') AS mean_ppm_uae
      FROM pf WHERE price_per_ml IS NOT NULL GROUP BY brand)
SELECT b.brand, CASE WHEN b.brand IS NULL THEN 'unknown' ELSE COALESCE(l.origin, 'designer') END AS brand_origin,
       b.n_products, r.mean_rating, r.mean_polarisation, p.mean_ppm_usa, p.mean_ppm_uae
FROM b LEFT JOIN r ON b.brand = r.brand LEFT JOIN p ON b.brand = p.brand
LEFT JOIN origin_lists l ON lower(regexp_replace(b.brand, '^\s+|\s+$', '', 'g')) = l.brand
