SELECT region_id, fuel, factor_id, published_at, g AS gco2perkwh,
       CASE WHEN g IS NULL THEN 'unknown' WHEN g <= 150 THEN 'low' WHEN g <= 400 THEN 'medium'
            ELSE 'high' END AS factor_level, publications
FROM (SELECT region_id, regexp_replace(lower(fuel), '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g') AS fuel,
             factor_id, published_at, @NUM(gco2perkwh) AS g,
             count(*) OVER (PARTITION BY region_id, regexp_replace(lower(fuel), '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')) AS publications,
             row_number() OVER (PARTITION BY region_id, regexp_replace(lower(fuel), '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g')
                                ORDER BY published_at DESC, factor_id DESC) AS rn
      FROM fuel_factors)
WHERE rn = 1
