WITH pages AS (
  SELECT snapshot_id, regexp_extract_all(html, '(?is)<table\b[^>]*>.*?</table>', 0) AS tables
  FROM rate_snapshots),
classed AS (
  SELECT snapshot_id, list_filter(tables, lambda t: list_contains(
    string_split_regex(trim(regexp_replace(
      regexp_extract(t, '(?is)^<table\b[^>]*?\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1),
      '^["'']|["'']$', '', 'g')), '\s+'),
    'table-responsive')) AS tables
  FROM pages),
body_rows AS (
  SELECT snapshot_id, flatten(list_transform(
    flatten(list_transform(tables, lambda t: regexp_extract_all(t, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1))),
    lambda b: regexp_extract_all(b, '(?is)<tr\b[^>]*>(.*?)</tr>', 1))) AS trs
  FROM classed)
SELECT snapshot_id, list_transform(trs, lambda r: list_transform(
    regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1),
    lambda c: array_to_string(list_filter(list_transform(string_split_regex(c, '<[^>]*>'),
      lambda p: regexp_replace(
        replace(replace(replace(replace(replace(replace(replace(
          list_reduce(list_prepend(p, regexp_extract_all(p, '&#([xX][0-9a-fA-F]+|[0-9]+);', 0)),
            lambda acc, ref: replace(acc, ref, CASE
              WHEN (CASE WHEN lower(ref[3]) = 'x' THEN TRY_CAST('0x' || ref[4:-2] AS BIGINT)
                         ELSE TRY_CAST(ref[3:-2] AS BIGINT) END) BETWEEN 1 AND 1114111
               AND (CASE WHEN lower(ref[3]) = 'x' THEN TRY_CAST('0x' || ref[4:-2] AS BIGINT)
                         ELSE TRY_CAST(ref[3:-2] AS BIGINT) END) NOT BETWEEN 55296 AND 57343
              THEN chr(CAST(CASE WHEN lower(ref[3]) = 'x' THEN TRY_CAST('0x' || ref[4:-2] AS BIGINT)
                                 ELSE TRY_CAST(ref[3:-2] AS BIGINT) END AS INT))
              ELSE chr(65533) END)),
          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&amp;', '&'),
        '^[\s' || chr(160) || ']+|[\s' || chr(160) || ']+$', '', 'g')),
      lambda p: p <> ''), ''))) AS page_rows
FROM body_rows
