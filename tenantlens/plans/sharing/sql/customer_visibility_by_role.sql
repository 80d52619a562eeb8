SELECT customer_id,
       count(*) FILTER (role_name = 'BankingAdvisor') AS BankingAdvisor,
       count(*) FILTER (role_name = 'InsuranceUser') AS InsuranceUser,
       count(*) FILTER (role_name = 'WealthAdvisor') AS WealthAdvisor,
       count(*) FILTER (role_name = 'AdminFull') AS AdminFull
FROM bank_customers LEFT JOIN {{role_grants}} g USING (customer_id)
GROUP BY customer_id
