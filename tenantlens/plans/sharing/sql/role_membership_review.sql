WITH members AS (
    SELECT * FROM {{role_members}}
    WHERE role_name IN ('BankingAdvisor', 'InsuranceUser', 'WealthAdvisor', 'AdminFull')
), assigned(user_email, role_name, customer_id, business_line) AS (
    SELECT lower(user_email), if(business_line = 'wealth', 'WealthAdvisor', 'InsuranceUser'),
           customer_id, business_line
    FROM customer_access JOIN bank_customers USING (customer_id)
    WHERE user_email <> '' AND business_line IN ('insurance', 'wealth')
    UNION
    SELECT lower(advisor_email), 'BankingAdvisor', customer_id, NULL
    FROM bank_customers WHERE advisor_email <> ''
    UNION
    SELECT user_email, role_name, customer_id, NULL
    FROM members, bank_customers WHERE role_name = 'AdminFull'
), counted AS (
    SELECT user_email, role_name, count(*) AS n, count(*) FILTER (consent IS NOT TRUE) AS unasked
    FROM assigned LEFT JOIN {{current_decisions}} d USING (customer_id, business_line)
    GROUP BY 1, 2
), accounts AS (
    SELECT lower(user_principal_name) AS user_email, bool_or(account_enabled IS TRUE) AS enabled
    FROM directory_objects GROUP BY 1
), activity AS (
    SELECT actor AS user_email, count(*) AS events FROM {{clean_events}}
    WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY 1
)
SELECT user_email, role_name, m.role_name IS NOT NULL AS is_member, coalesce(n, 0) AS customers,
       if(role_name IN ('InsuranceUser', 'WealthAdvisor'), coalesce(unasked, 0), NULL)
           AS without_consent,
       coalesce(events, 0) AS accesses,
       CASE WHEN enabled IS NULL THEN 'unknown_account' WHEN NOT enabled THEN 'disabled'
            WHEN NOT is_member THEN 'not_member' WHEN n IS NULL THEN 'no_customers'
            WHEN events IS NULL THEN 'inactive' ELSE 'ok' END AS finding
FROM members m FULL JOIN counted USING (user_email, role_name)
LEFT JOIN accounts USING (user_email) LEFT JOIN activity USING (user_email)
