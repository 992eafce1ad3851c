-- Three venue lists in one catalog; the list without ids is numbered after the others.
SELECT venue_key, list_name,
  CASE WHEN list_name = 'list_c'
       THEN (SELECT max(venue_id) FROM venue_list WHERE list_name <> 'list_c')
            + row_number() OVER (PARTITION BY list_name = 'list_c' ORDER BY venue_key)
       ELSE venue_id END AS venue_id,
  regexp_replace(trim(venue_name), '^''+|''+$', '', 'g') AS venue_name, city, website
FROM venue_list
