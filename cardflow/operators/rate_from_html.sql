WITH r AS ({rows}),
u AS (
  SELECT snapshot_id, page_rows,
    list_filter(page_rows, lambda c: len(c) >= 5 AND upper(c[1]) = 'USD')[1] AS usd
  FROM r),
v AS (
  SELECT snapshot_id, page_rows, usd,
    regexp_replace(replace(usd[5], ',', ''), '^\s+|\s+$', '', 'g') AS sell
  FROM u),
o AS (
  SELECT snapshot_id,
    CASE WHEN page_rows IS NULL OR len(page_rows) = 0 THEN 'no_table'
         WHEN usd IS NULL THEN 'no_usd_row'
         WHEN regexp_full_match(sell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'found'
         ELSE 'bad_cell' END AS outcome,
    sell
  FROM v)
SELECT snapshot_id, outcome,
  CASE outcome WHEN 'found' THEN CAST(sell AS DOUBLE) WHEN 'no_usd_row' THEN 24000.0 END AS html_rate
FROM o
