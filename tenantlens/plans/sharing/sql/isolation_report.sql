WITH mapped AS (FROM customer_access WHERE user_email <> ''),
insured AS (SELECT customer_id FROM mapped WHERE business_line = 'insurance'),
advisors AS (
    SELECT customer_id, lower(advisor_email) FROM bank_customers WHERE advisor_email <> ''
    UNION
    SELECT customer_id, lower(user_email) FROM mapped WHERE business_line = 'banking'
), found(check_name, customer_id) AS (
    SELECT 'advisor_overlap', customer_id FROM advisors SEMI JOIN bank_customers USING (customer_id)
    GROUP BY customer_id HAVING count(*) > 1
    UNION ALL
    SELECT 'advisor_coverage', customer_id FROM bank_customers
    ANTI JOIN (FROM {{role_grants}} WHERE role_name = 'BankingAdvisor') g USING (customer_id)
    UNION ALL
    SELECT 'insurance_without_contract', customer_id FROM bank_customers
    SEMI JOIN insured USING (customer_id) ANTI JOIN insurance_contracts USING (customer_id)
    UNION ALL
    SELECT 'hidden_from_insurance', customer_id FROM bank_customers
    ANTI JOIN insured USING (customer_id)
), checks(check_name, severity) AS (
    VALUES ('advisor_overlap', 'FAIL'), ('advisor_coverage', 'WARNING'),
           ('insurance_without_contract', 'FAIL'), ('hidden_from_insurance', 'INFO')
)
SELECT check_name, if(severity = 'INFO' OR count(customer_id) > 0, severity, 'PASS') AS status,
       count(customer_id) AS customers, min(customer_id) AS first_customer
FROM checks LEFT JOIN found USING (check_name)
GROUP BY check_name, severity
