WITH j AS (
  SELECT snapshot_id,
    CASE WHEN json_valid(api_json) AND json_type(api_json) = 'OBJECT'
      THEN json_extract(api_json, '$.rates.VND') END AS v
  FROM rate_snapshots),
t AS (
  SELECT snapshot_id, json_type(v) AS ty,
    regexp_replace(CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE CAST(v AS VARCHAR) END,
                   '^\s+|\s+$', '', 'g') AS txt
  FROM j)
SELECT snapshot_id,
  CASE WHEN ty IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(txt AS DOUBLE)
       WHEN ty = 'VARCHAR' AND regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(txt AS DOUBLE) END AS api_rate
FROM t
