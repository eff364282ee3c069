WITH rr AS ({resolve}),
latest AS (SELECT snapshot_id FROM rate_snapshots ORDER BY captured_at DESC, snapshot_id DESC LIMIT 1)
SELECT rate FROM rr JOIN latest USING (snapshot_id)
