WITH customers AS (
    SELECT count(d.bridge_id) > 0 AS in_bridge, count(*) FILTER (d.consent) > 0 AS consenting,
           count(k.contract_id) > 0 AS has_contract,
           count(*) FILTER (k.status ILIKE 'active') > 0 AS has_active_contract,
           count(DISTINCT k.contract_id) AS own_contracts, count(claim_id) AS own_claims
    FROM bank_customers c
    LEFT JOIN {{current_decisions}} d
           ON d.customer_id = c.customer_id AND d.business_line = 'insurance'
    LEFT JOIN insurance_contracts k ON k.customer_id = c.customer_id
    LEFT JOIN insurance_claims s ON s.contract_id = k.contract_id
    GROUP BY c.customer_id
)
SELECT in_bridge, consenting, has_contract, has_active_contract, count(*) AS customers,
       sum(own_contracts)::BIGINT AS contracts, sum(own_claims)::BIGINT AS claims,
       in_bridge AND NOT consenting AS exposed_without_consent
FROM customers
GROUP BY 1, 2, 3, 4
