WITH r AS ({rows})
SELECT snapshot_id, CAST(generate_subscripts(page_rows, 1) AS INT) AS row_no, unnest(page_rows) AS cells
FROM r
