-- Each user with each customer they see, once per role that grants it.
WITH members AS {{role_members}}
SELECT m.user_email, customer_id, role_name
FROM members m JOIN bank_customers c ON lower(c.advisor_email) = m.user_email
WHERE role_name = 'BankingAdvisor'
UNION
SELECT m.user_email, customer_id, role_name
FROM members m
JOIN customer_access a ON lower(a.user_email) = m.user_email
JOIN bank_customers USING (customer_id)
WHERE (role_name, business_line) IN (('InsuranceUser', 'insurance'), ('WealthAdvisor', 'wealth'))
UNION
SELECT user_email, unnest((SELECT list(customer_id) FROM bank_customers)), role_name
FROM members WHERE role_name = 'AdminFull'
