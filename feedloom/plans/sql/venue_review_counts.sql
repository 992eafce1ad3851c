-- Listed review counts parsed from text against reviews held per venue name.
SELECT v.venue_key,
  CAST(trunc(TRY_CAST(v.total_reviews_a AS DOUBLE)) AS INTEGER) AS listed_a,
  CAST(trunc(TRY_CAST(v.total_reviews_b AS DOUBLE)) AS INTEGER) AS listed_b,
  (SELECT count(*) FROM venue_reviews r WHERE r.source = 'site_y' AND r.venue_name = v.venue_name) AS held_a,
  (SELECT count(*) FROM venue_reviews r WHERE r.source = 'site_g' AND r.venue_name = v.venue_name) AS held_b
FROM venue_list v
