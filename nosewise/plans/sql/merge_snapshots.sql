-- Clean offers left-joined with clean profiles on exact (name, brand, scrape_date).
WITH offers AS ({clean_offer_snapshots}),
profiles AS ({clean_profile_snapshots})
SELECT o.scrape_date, o.name, o.brand, COALESCE(o.category, p.category) AS category,
       o.country, o.currency, o.price, o.price_eur, o.bottle_size_ml, o.price_per_ml, o.stars, o.reviews,
       o.availability, o.listing_url,
       p.profile_url, p.year, p.rating, p.votes, p.gender, p.fragrance_family, p.main_accords, p.perfumers,
       p.top_notes, p.middle_notes, p.base_notes, p.votes_love, p.votes_like, p.votes_ok, p.votes_dislike,
       p.votes_hate, p.season_spring, p.season_summer, p.season_fall, p.season_winter, p.wear_day, p.wear_night
FROM offers o LEFT JOIN profiles p
  ON o.name = p.name AND o.brand = p.brand AND o.scrape_date = p.scrape_date
