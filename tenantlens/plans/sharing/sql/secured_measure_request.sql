WITH seen AS {{view_as_user}},
customers AS (FROM seen WHERE table_name = 'bank_customers'),
placed(user_email, customer_id, request, group_value) AS (
    SELECT user_email, customer_id, 'by_segment', segment FROM customers
    UNION ALL
    SELECT user_email, customer_id, 'by_advisor', advisor_email FROM customers
    WHERE NOT contains(hidden_columns, 'advisor_email')
    UNION ALL
    SELECT user_email, customer_id, 'premium_by_region', region FROM customers
    WHERE upper(segment) = 'PREMIUM'
), claimed AS (
    SELECT contract_id, count(*) AS claims
    FROM insurance_claims WHERE upper(status) = 'OPEN' GROUP BY 1
)
SELECT user_email, request, coalesce(group_value, '') AS group_value, count(*) AS contracts,
       count(*) FILTER (upper(status) = 'ACTIVE') AS active_contracts,
       coalesce(sum(claims), 0)::BIGINT AS open_claims,
       count(DISTINCT customer_id) FILTER (claims > 0) AS customers_with_open_claim,
       if(active_contracts > 0, open_claims / active_contracts, 0) AS claim_rate,
       (sum(coalesce(premium, 0)) FILTER (hidden_columns = ''))::DECIMAL(28, 2) AS total_premium
FROM placed
JOIN (FROM seen WHERE table_name = 'insurance_contracts') USING (user_email, customer_id)
LEFT JOIN claimed USING (contract_id)
GROUP BY 1, 2, 3
