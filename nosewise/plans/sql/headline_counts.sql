-- Products tracked, rows with a EUR price and rows with a rating, over the merged history.
WITH m AS ({merge_snapshots})
SELECT count(DISTINCT (name, brand)) AS n_products, count(price_eur) AS n_priced, count(rating) AS n_rated FROM m
