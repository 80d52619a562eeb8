WITH banking AS (FROM customer_holdings WHERE business_line = 'banking')
SELECT user_email, c.customer_id, name, region, segment,
       (SELECT count(*) FROM banking h WHERE h.customer_id = c.customer_id) AS accounts,
       (SELECT coalesce(sum(balance), 0) FROM banking h
        WHERE h.customer_id = c.customer_id)::DECIMAL(28, 2) AS balance_total,
       (SELECT count(*) FROM insurance_contracts k WHERE k.customer_id = c.customer_id)
           AS contracts,
       (SELECT count(*) FROM insurance_contracts k JOIN insurance_claims USING (contract_id)
        WHERE k.customer_id = c.customer_id) AS claims
FROM {{role_grants}} g JOIN bank_customers c ON c.customer_id = g.customer_id
WHERE role_name = 'BankingAdvisor'
