SELECT row_number() OVER (ORDER BY g ASC NULLS LAST, factor_id) AS pos, factor_id, region_id, fuel,
       g AS gco2perkwh, published_at,
       CASE WHEN g IS NULL THEN 'unknown' WHEN g <= 150 THEN 'low' WHEN g <= 400 THEN 'medium'
            ELSE 'high' END AS factor_level,
       TIMESTAMPTZ '2025-03-15 00:00:00+00' AS processed_ts
FROM (SELECT *, @NUM(gco2perkwh) AS g FROM fuel_factors)
