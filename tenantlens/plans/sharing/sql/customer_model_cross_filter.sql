-- Each slicer value's keys are followed from table to table, and the rows with those keys counted.
WITH variants(relationships) AS (VALUES ('one_way'), ('two_way'), ('via_bridge')),
model_rows(table_name, slicer, stored_value, customer_id, contract_id, premium) AS (
    SELECT 'contracts', 'contract_type', contract_type, customer_id, contract_id, premium
    FROM insurance_contracts
    UNION ALL SELECT 'customers', 'segment', segment, customer_id, NULL, NULL FROM bank_customers
    UNION ALL SELECT 'accounts', 'product_type', product_type, customer_id, NULL, NULL
    FROM customer_holdings WHERE business_line = 'banking'
    UNION ALL SELECT 'bridge', 'sharing_scope', sharing_scope, customer_id, NULL, NULL
    FROM customer_consents WHERE business_line = 'insurance'
    UNION ALL SELECT 'mappings', 'user_email', user_email, customer_id, NULL, NULL
    FROM customer_access
    UNION ALL SELECT 'claims', 'claim_type', claim_type, NULL, contract_id, NULL
    FROM insurance_claims
), facts AS (
    SELECT table_name, customer_id, contract_id, premium FROM model_rows
), sliced AS (
    SELECT {'variant': relationships, 'slicer': slicer, 'value': lower(coalesce(stored_value, '')),
            'start': table_name} AS s, table_name, customer_id, contract_id, premium
    FROM variants, model_rows
), kept_customers AS (
    FROM sliced WHERE table_name = 'customers'
    UNION ALL
    SELECT s, f.* FROM (
        SELECT DISTINCT s, customer_id FROM sliced
        WHERE s.variant = 'two_way' AND table_name <> 'customers'
    ) k JOIN facts f ON f.customer_id = k.customer_id AND f.table_name = 'customers'
), second_step AS (
    FROM sliced WHERE table_name <> 'customers'
    UNION ALL
    SELECT s, f.* FROM kept_customers k JOIN facts f ON f.customer_id = k.customer_id
    WHERE f.table_name NOT IN ('customers', s.start)
      AND NOT (s.variant = 'via_bridge' AND f.table_name = 'contracts')
), third_step AS (
    FROM second_step
    UNION ALL
    SELECT s, f.* FROM (
        SELECT DISTINCT s, customer_id FROM second_step
        WHERE s.variant = 'via_bridge' AND table_name = 'bridge'
    ) k JOIN facts f ON f.customer_id = k.customer_id AND f.table_name = 'contracts'
), kept AS (
    SELECT s, table_name, count(*) AS n, sum(premium) AS premium FROM (
        FROM kept_customers UNION ALL FROM third_step
        UNION ALL
        SELECT s, f.* FROM third_step k JOIN facts f ON f.contract_id = k.contract_id
        WHERE k.table_name = 'contracts' AND f.table_name = 'claims'
    ) GROUP BY ALL
    UNION ALL
    SELECT s, t.*
    FROM (SELECT DISTINCT s FROM sliced),
         (SELECT table_name, count(*), sum(premium) FROM facts GROUP BY ALL) t
    WHERE NOT (s.start IN ('customers', table_name)
               OR s.variant = 'two_way' AND s.start <> 'claims'
               OR s.start = 'contracts' AND table_name = 'claims'
               OR s.variant = 'via_bridge' AND s.start = 'bridge'
                  AND table_name IN ('contracts', 'claims'))
)
SELECT s.variant AS relationships, s.slicer AS slicer, s.value AS slicer_value,
       sum(if(table_name = 'customers', n, 0))::BIGINT AS customers,
       sum(if(table_name = 'accounts', n, 0))::BIGINT AS accounts,
       sum(if(table_name = 'bridge', n, 0))::BIGINT AS bridge,
       sum(if(table_name = 'mappings', n, 0))::BIGINT AS mappings,
       sum(if(table_name = 'contracts', n, 0))::BIGINT AS contracts,
       sum(if(table_name = 'claims', n, 0))::BIGINT AS claims,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium
FROM kept
GROUP BY ALL
