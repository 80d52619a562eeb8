WITH requests AS (
    SELECT DISTINCT lower(user_principal_name) AS user_email,
           unnest(['bank_customers', 'customer_holdings', 'customer_consents', 'customer_access',
                   'insurance_contracts', 'insurance_claims']) AS table_name
    FROM directory_objects WHERE user_principal_name <> ''
), judged AS (
    SELECT *, role_name = 'BankingAdvisor' OR role_name = 'InsuranceUser' AND table_name IN (
               'customer_access', 'insurance_contracts', 'insurance_claims') AS permits
    FROM requests LEFT JOIN {{role_members}} m USING (user_email)
)
SELECT user_email, table_name, count(*) FILTER (permits) > 0 AS allowed,
       coalesce(string_agg(role_name, ', ' ORDER BY role_name) FILTER (permits), '') AS via_roles
FROM judged
GROUP BY ALL
