WITH api AS ({api}), page AS ({page})
SELECT api.snapshot_id,
  COALESCE(api.api_rate, CASE page.outcome WHEN 'found' THEN page.html_rate WHEN 'no_usd_row' THEN 24000.0 END, 26000.0) AS rate
FROM api JOIN page USING (snapshot_id)
