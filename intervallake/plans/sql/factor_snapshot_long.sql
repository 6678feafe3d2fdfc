SELECT snapshot_id, fetched_at, position,
       regexp_replace(lower(key), '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g') AS fuel,
       @NUM(value_text) AS gco2_value
FROM snapshot_pairs
