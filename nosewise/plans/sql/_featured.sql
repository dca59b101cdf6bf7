-- Merged rows with brand origin, sentiment, dominant season, note count and years on market.
WITH m AS ({merge_snapshots}),
t AS (
  SELECT m.*, (votes_love + votes_like + votes_ok + votes_dislike + votes_hate) AS total,
         greatest(COALESCE(season_spring, 0), COALESCE(season_summer, 0), COALESCE(season_fall, 0), COALESCE(season_winter, 0)) AS top_season
  FROM m
)
SELECT t.scrape_date, t.name, t.brand, t.category, t.country, t.currency, t.price, t.price_eur, t.bottle_size_ml,
       t.price_per_ml, t.stars, t.reviews, t.availability, t.listing_url, t.profile_url, t.year, t.rating, t.votes,
       t.gender, t.fragrance_family, t.main_accords, t.perfumers, t.top_notes, t.middle_notes, t.base_notes,
       t.votes_love, t.votes_like, t.votes_ok, t.votes_dislike, t.votes_hate, t.season_spring, t.season_summer,
       t.season_fall, t.season_winter, t.wear_day, t.wear_night,
       CASE WHEN t.brand IS NULL THEN 'unknown' ELSE COALESCE(l.origin, 'designer') END AS brand_origin,
       CASE WHEN total IS NOT NULL AND total <> 0 THEN (votes_love - votes_hate) / total END AS sentiment_polarisation,
       CASE WHEN total IS NOT NULL AND total <> 0 THEN (votes_love + votes_like) / total END AS crowd_pleaser_index,
       CASE WHEN top_season = 0 THEN 'unknown'
            WHEN COALESCE(season_spring, 0) = top_season THEN 'spring'
            WHEN COALESCE(season_summer, 0) = top_season THEN 'summer'
            WHEN COALESCE(season_fall, 0) = top_season THEN 'fall'
            ELSE 'winter' END AS season_dominant,
       CAST(len(list_distinct(list_filter(list_transform(
            string_split(COALESCE(top_notes, '') || ',' || COALESCE(middle_notes, '') || ',' || COALESCE(base_notes, ''), ','),
            lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''))) AS INTEGER) AS note_count,
       CAST(2026 - t.year AS INTEGER) AS years_on_market
FROM t LEFT JOIN origin_lists l ON lower(regexp_replace(t.brand, '^\s+|\s+$', '', 'g')) = l.brand
