SELECT customer_id, name, region, segment, birth_date, sharing_scope, consent_at
FROM bank_customers JOIN {{current_decisions}} d USING (customer_id)
WHERE business_line = 'insurance' AND consent
