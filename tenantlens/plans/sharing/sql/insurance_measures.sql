WITH facts AS (
    SELECT customer_id, status ILIKE 'active' AS is_active, premium, false AS is_open
    FROM insurance_contracts
    UNION ALL
    SELECT customer_id, false, NULL, s.status ILIKE 'open'
    FROM insurance_claims s LEFT JOIN insurance_contracts USING (contract_id)
), placed AS (
    SELECT facts.*, coalesce(region, '') AS r, coalesce(upper(segment), '') AS s
    FROM facts LEFT JOIN bank_customers USING (customer_id)
)
SELECT grouping(r) = 1 AS is_total, coalesce(r, '') AS region, coalesce(s, '') AS segment,
       count(*) FILTER (is_active) AS active_contracts,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
       count(*) FILTER (is_open) AS open_claims,
       coalesce(open_claims / nullif(active_contracts, 0), 0) AS claim_rate,
       count(DISTINCT customer_id) FILTER (is_open) AS customers_with_open_claim
FROM placed
GROUP BY GROUPING SETS ((r, s), ())
