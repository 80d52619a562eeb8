SELECT url, count(*) AS probes, avg(is_up::INT) AS availability,
       count(*) FILTER (http_status BETWEEN 400 AND 499) / count(*) AS share_4xx,
       count(*) FILTER (http_status >= 500) / count(*) AS share_5xx,
       count(*) FILTER (http_status IS NULL) / count(*) AS share_no_answer,
       quantile_cont(elapsed_ms::DOUBLE, 0.5) FILTER (is_up) AS p50_ms,
       quantile_cont(elapsed_ms::DOUBLE, 0.95) FILTER (is_up) AS p95_ms,
       coalesce(p95_ms > 3000, false) AS too_slow
FROM {{distinct_probes}}
GROUP BY url
