WITH claim_counts AS (
    SELECT contract_id, count(*) AS claims FROM insurance_claims GROUP BY 1
), dated AS (
    SELECT date_role, strftime(if(date_role = 'start', start_date, end_date), '%Y-%m') AS month,
           1 AS contracts, claims, premium
    FROM insurance_contracts LEFT JOIN claim_counts USING (contract_id),
         (VALUES ('start'), ('end')) roles(date_role)
    UNION ALL
    SELECT 'claim', month, (c.contract_id IS NOT NULL)::INT, claims, premium
    FROM (SELECT strftime(claim_date, '%Y-%m') AS month, contract_id, count(*) AS claims
          FROM insurance_claims GROUP BY ALL) claimed
    LEFT JOIN insurance_contracts c ON c.contract_id = claimed.contract_id
)
SELECT date_role, month, coalesce(sum(contracts), 0)::BIGINT AS contracts,
       coalesce(sum(claims), 0)::BIGINT AS claims,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium
FROM (SELECT DISTINCT month FROM dated WHERE month IS NOT NULL)
CROSS JOIN (VALUES ('start'), ('end'), ('claim')) roles(date_role)
LEFT JOIN dated USING (date_role, month)
GROUP BY 1, 2
