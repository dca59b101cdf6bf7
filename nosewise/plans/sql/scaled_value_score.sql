-- Per merged row: scaled rating over scaled unit price.
WITH s AS ({minmax_scaled_values})
SELECT scrape_date, country, name, brand,
       CASE WHEN price_per_ml_scaled > 0 THEN rating_scaled / (price_per_ml_scaled + 0.000001) END AS value_score
FROM s
