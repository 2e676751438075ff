SELECT year, cargo_type, route, w.report_id, w.volume_mt, w.source, w.reported_at
FROM (
    SELECT year, cargo_type, route,
           arg_max({'report_id': report_id, 'volume_mt': CASE WHEN isnan(volume_mt) THEN NULL ELSE volume_mt END,
                    'source': source, 'reported_at': reported_at}, (reported_at, report_id)) AS w
    FROM shipping_reports GROUP BY year, cargo_type, route
)
