-- The latest factor snapshot whose body parses and whose data list is not empty.
SELECT snapshot_id AS id FROM factor_snapshots
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
  AND json_array_length(body, '$.data') > 0
ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
