-- Per merged row: polarisation, crowd-pleaser index, dominant season and note count.
WITH f AS ({_featured})
SELECT scrape_date, country, name, brand, sentiment_polarisation, crowd_pleaser_index, season_dominant, note_count FROM f
