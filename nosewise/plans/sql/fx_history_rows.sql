-- The rate cache flattened to one row per date and currency.
SELECT rate_date, e.key AS currency, e.value AS rate_to_eur
FROM fx_rates, UNNEST(map_entries(rates)) AS t(e)
