WITH aliases AS (
    SELECT lower(mail) AS old_mail, any_value(lower(user_principal_name)) AS target
    FROM directory_objects WHERE mail <> '' AND user_principal_name <> ''
    GROUP BY 1 HAVING count(DISTINCT lower(user_principal_name)) = 1
), addresses(table_name, customer_id, old_address) AS (
    SELECT 'bank_customers', customer_id, advisor_email FROM bank_customers
    UNION ALL
    SELECT 'customer_access', customer_id, user_email FROM customer_access
)
SELECT table_name, customer_id, old_address, coalesce(target, old_address) AS new_address,
       target IS NOT NULL AS remapped
FROM addresses LEFT JOIN aliases ON old_mail = lower(old_address) AND old_mail <> target
