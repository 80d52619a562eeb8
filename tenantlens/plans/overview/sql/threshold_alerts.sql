WITH readings(rule, entity, value, threshold) AS (
    SELECT 'api_latency', endpoint, p95_duration_ms, 2000::DOUBLE FROM {{api_endpoint_rankings}}
    UNION ALL
    SELECT 'api_errors', app_id, error_rate, 0.05 FROM {{api_app_governance}}
    UNION ALL
    SELECT 'api_volume', call_date::VARCHAR, anomaly_score, 2 FROM {{api_daily_trend}}
    UNION ALL
    SELECT 'activity_spike', event_date::VARCHAR, events / moving_average, 1.5
    FROM {{activity_daily_spikes}} WHERE is_spike
    UNION ALL
    SELECT 'refresh_failures', dataset_id, count(*) FILTER (failed) / count(*), 0.05
    FROM {{clean_events}} WHERE operation LIKE '%Refresh%' GROUP BY dataset_id
    UNION ALL
    SELECT 'portal_latency', url, p95_ms, 3000 FROM {{portal_availability}}
)
SELECT * FROM readings WHERE entity <> '' AND value > threshold
