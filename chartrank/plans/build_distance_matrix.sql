WITH r AS (SELECT DISTINCT region FROM chart_rows WHERE region <> 'global'),
p AS (SELECT region, lat, lon FROM markets WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.region AS region1, b.region AS region2,
       CASE WHEN pa.region IS NOT NULL AND pb.region IS NOT NULL THEN
       2 * 6371.0088 * asin(least(1e0, sqrt(pow(sin(radians(pb.lat - pa.lat) / 2), 2)
         + cos(radians(pa.lat)) * cos(radians(pb.lat)) * pow(sin(radians(pb.lon - pa.lon) / 2), 2)))) END AS km
FROM r a CROSS JOIN r b LEFT JOIN p pa ON a.region = pa.region LEFT JOIN p pb ON b.region = pb.region
