SELECT customer_id, name, segment, count(*) AS contracts,
       count(*) FILTER (status ILIKE 'active') AS active_contracts
FROM bank_customers JOIN insurance_contracts USING (customer_id)
WHERE segment ILIKE 'premium'
  AND customer_id IN (SELECT customer_id FROM customer_consents WHERE business_line = 'insurance')
GROUP BY ALL
