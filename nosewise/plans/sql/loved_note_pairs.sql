-- Two notes of one product, by its latest profile: products with both, lift, mean rating and polarisation.
WITH f AS (
  SELECT *, votes_love + votes_like + votes_ok + votes_dislike + votes_hate AS total FROM ({_profile_facts})
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), lower(regexp_replace(brand, '^\s+|\s+$', '', 'g'))
                             ORDER BY scrape_date DESC, name COLLATE "C", brand COLLATE "C") = 1
),
p AS (
  SELECT row_number() OVER () AS id, rating, CASE WHEN total > 0 THEN (votes_love - votes_hate) / total END AS polarisation,
         list_distinct(list_filter(list_transform(string_split(concat_ws(',', top_notes, middle_notes, base_notes), ','),
                                                  lambda x: lower(trim(x))), lambda x: x <> '')) AS notes
  FROM f
),
e AS (SELECT id, rating, polarisation, unnest(notes) AS note FROM p),
c AS (SELECT note, count(*) AS n FROM e GROUP BY note),
q AS (SELECT a.note AS note_a, b.note AS note_b, count(*) AS n_products, avg(a.rating) AS mean_rating, avg(a.polarisation) AS mean_polarisation
      FROM e a JOIN e b ON a.id = b.id AND a.note < b.note GROUP BY ALL)
SELECT note_a, note_b, n_products, n_products * (SELECT count(DISTINCT id) FROM e) / (x.n * y.n) AS lift, mean_rating, mean_polarisation
FROM q JOIN c x ON x.note = note_a JOIN c y ON y.note = note_b
