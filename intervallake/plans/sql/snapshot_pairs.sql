-- Key/value pairs of every element of every parseable factor snapshot.
SELECT s.snapshot_id, s.fetched_at, s.position, j.key, j.id AS key_order,
       json_extract_string(j.value, '$') AS value_text
FROM (SELECT snapshot_id, fetched_at,
             CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS e
      FROM (SELECT *, CAST(json_extract(body, '$.data[*]') AS JSON[]) AS items FROM factor_snapshots
            WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY')) s,
     json_each(s.e) j
