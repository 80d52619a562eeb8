WITH selected(rule_name, customer_id) AS (
    SELECT 'any_contract', customer_id FROM insurance_contracts
    UNION
    SELECT 'active_contract', customer_id FROM insurance_contracts WHERE upper(status) = 'ACTIVE'
    UNION
    SELECT 'bridge_contract', customer_id FROM customer_consents WHERE business_line = 'insurance'
), claimed AS (
    SELECT contract_id, count(*) AS claims FROM insurance_claims GROUP BY 1
)
SELECT rule_name, customer_id, name, region, segment, birth_date, count(*) AS contracts,
       coalesce(sum(claims), 0)::BIGINT AS claims,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium
FROM selected
JOIN bank_customers USING (customer_id)
JOIN insurance_contracts USING (customer_id)
LEFT JOIN claimed USING (contract_id)
GROUP BY ALL
