-- Stored profile pages long enough and holding the description marker.
SELECT page_id, scrape_date, name, brand, CAST(length(html) AS INTEGER) AS n_chars
FROM product_pages
WHERE length(html) >= 5000 AND contains(html, 'perfume-description-content')
