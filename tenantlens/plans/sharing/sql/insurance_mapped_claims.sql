SELECT user_email, claim_id, customer_id, contract_id, contract_type, premium, claim_date, amount,
       s.status AS claim_status
FROM {{role_grants}} g
JOIN insurance_contracts USING (customer_id)
JOIN insurance_claims s USING (contract_id)
WHERE role_name = 'InsuranceUser'
