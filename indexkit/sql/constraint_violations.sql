SELECT 'ice_extent' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL OR month IS NULL OR region IS NULL) AS violations FROM ice_extent
UNION ALL SELECT 'ice_extent', 'month_range', count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) FROM ice_extent
UNION ALL SELECT 'ice_extent', 'region_length', count(*) FILTER (WHERE length(region) > 50) FROM ice_extent
UNION ALL SELECT 'ice_extent', 'extent_range', count(*) FILTER (WHERE abs(extent_mkm2) >= 10000 OR abs(anomaly_mkm2) >= 10000) FROM ice_extent
UNION ALL SELECT 'ice_extent', 'unique_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS c FROM ice_extent WHERE year IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL GROUP BY year, month, region)
UNION ALL SELECT 'shipping_stats', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM shipping_stats
UNION ALL SELECT 'shipping_stats', 'cargo_type_length', count(*) FILTER (WHERE length(cargo_type) > 50) FROM shipping_stats
UNION ALL SELECT 'shipping_stats', 'route_length', count(*) FILTER (WHERE length(route) > 30) FROM shipping_stats
UNION ALL SELECT 'shipping_stats', 'unique_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS c FROM shipping_stats WHERE year IS NOT NULL AND cargo_type IS NOT NULL AND route IS NOT NULL GROUP BY year, cargo_type, route)
UNION ALL SELECT 'route_economics', 'not_null', count(*) FILTER (WHERE year IS NULL OR route IS NULL) FROM route_economics
UNION ALL SELECT 'route_economics', 'route_length', count(*) FILTER (WHERE length(route) > 30) FROM route_economics
UNION ALL SELECT 'route_economics', 'port_length', count(*) FILTER (WHERE length(origin_port) > 100 OR length(dest_port) > 100) FROM route_economics
