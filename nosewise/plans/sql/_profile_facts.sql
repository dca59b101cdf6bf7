-- Profile facts without ids: latest fetch per product and date, for profiled products.
WITH p AS ({_profiles_fetched}),
prod AS ({_products}),
r AS (SELECT p.* FROM p JOIN prod ON p.name = prod.name AND p.brand = prod.brand
      QUALIFY row_number() OVER (PARTITION BY p.name, p.brand, p.scrape_date ORDER BY p.fetched_at DESC, p.rating DESC NULLS LAST, p.votes DESC NULLS LAST, p.fragrance_family COLLATE "C" DESC NULLS LAST, p.main_accords COLLATE "C" DESC NULLS LAST, p.perfumers COLLATE "C" DESC NULLS LAST, p.top_notes COLLATE "C" DESC NULLS LAST, p.middle_notes COLLATE "C" DESC NULLS LAST, p.base_notes COLLATE "C" DESC NULLS LAST, p.votes_love DESC NULLS LAST, p.votes_like DESC NULLS LAST, p.votes_ok DESC NULLS LAST, p.votes_dislike DESC NULLS LAST, p.votes_hate DESC NULLS LAST, p.season_spring DESC NULLS LAST, p.season_summer DESC NULLS LAST, p.season_fall DESC NULLS LAST, p.season_winter DESC NULLS LAST, p.wear_day DESC NULLS LAST, p.wear_night DESC NULLS LAST) = 1)
SELECT * FROM r
