-- Price facts without ids: latest fetch per product, date and market, for profiled products.
WITH o AS ({_offers_fetched}),
prod AS ({_products}),
r AS (SELECT o.* FROM o JOIN prod ON o.name = prod.name AND o.brand = prod.brand
      QUALIFY row_number() OVER (PARTITION BY o.name, o.brand, o.scrape_date, o.country
                                 ORDER BY o.fetched_at DESC, o.currency COLLATE "C" DESC NULLS LAST, o.price DESC NULLS LAST,
                                          o.price_eur DESC NULLS LAST, o.price_per_ml DESC NULLS LAST, o.stars DESC NULLS LAST,
                                          o.reviews DESC NULLS LAST, o.availability COLLATE "C" DESC NULLS LAST) = 1)
SELECT name, brand, scrape_date, country,
       NULLIF(regexp_replace(currency, '^\s+|\s+$', '', 'g'), '') AS currency, price, price_eur, price_per_ml,
       stars, reviews, NULLIF(regexp_replace(availability, '^\s+|\s+$', '', 'g'), '') AS availability
FROM r
