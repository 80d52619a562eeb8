WITH daily AS (
    SELECT call_date AS d, count(*) AS n, avg(is_error::INT) AS error_rate,
           avg(is_write::INT) AS write_rate
    FROM {{clean_calls}} GROUP BY 1
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS call_date FROM daily
)
SELECT call_date, coalesce(t.n, 0) AS calls, t.error_rate, t.write_rate,
       (calls - p.n) / p.n AS wow_change,
       (SELECT coalesce(sum(w.n), 0) FROM daily w
        WHERE w.d BETWEEN call_date - 6 AND call_date)::BIGINT AS calls_last_7_days,
       (SELECT coalesce(sum(w.n), 0) FROM daily w
        WHERE w.d BETWEEN call_date - 29 AND call_date)::BIGINT AS calls_last_30_days,
       calls / (SELECT avg(n) FROM daily) - 1 AS anomaly_score
FROM days LEFT JOIN daily t ON t.d = call_date LEFT JOIN daily p ON p.d = call_date - 7
