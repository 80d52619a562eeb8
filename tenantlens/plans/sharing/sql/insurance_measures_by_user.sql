WITH contracts AS (
    SELECT *, (SELECT count(*) FROM insurance_claims s
               WHERE s.contract_id = k.contract_id AND s.status ILIKE 'open') AS still_open
    FROM insurance_contracts k
)
SELECT user_email, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (status ILIKE 'active') AS active_contracts,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
       coalesce(sum(still_open), 0)::BIGINT AS open_claims,
       coalesce(open_claims / nullif(active_contracts, 0), 0) AS claim_rate,
       count(DISTINCT customer_id) FILTER (still_open > 0) AS customers_with_open_claim
FROM {{role_grants}} g LEFT JOIN contracts USING (customer_id)
WHERE role_name = 'InsuranceUser'
GROUP BY user_email
