SELECT row_number() OVER (ORDER BY v ASC NULLS LAST, fuel) AS pos, fuel, v AS gco2_value,
       CASE WHEN v IS NULL THEN 'unknown' WHEN v <= 150 THEN 'low' WHEN v <= 400 THEN 'medium'
            ELSE 'high' END AS factor_level
FROM (SELECT k.fuel, @NUM(p.value_text) AS v
      FROM (SELECT DISTINCT position FROM snapshot_pairs WHERE snapshot_id = (SELECT id FROM latest)) el
      CROSS JOIN (SELECT DISTINCT key,
                         trim(regexp_replace(lower(trim(key, ' ' || chr(9) || chr(10) || chr(13) || chr(160))),
                                             '[^a-z0-9]+', '_', 'g'), '_') AS fuel
                  FROM snapshot_pairs WHERE snapshot_id = (SELECT id FROM latest)) k
      LEFT JOIN (SELECT * FROM snapshot_pairs WHERE snapshot_id = (SELECT id FROM latest)) p
        ON p.position = el.position AND p.key = k.key)
