WITH counted AS (
    SELECT DISTINCT ON (customer_id, business_line, consent_at)
           customer_id, business_line, bridge_id, consent_at, consent IS TRUE AS shared,
           if(consent, sharing_scope, NULL) AS sharing_scope
    FROM customer_consents ORDER BY bridge_id DESC
), openings AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) OVER (PARTITION BY customer_id, business_line) AS total
    FROM counted
    WINDOW in_order AS (PARTITION BY customer_id, business_line ORDER BY consent_at NULLS FIRST)
    QUALIFY shared IS DISTINCT FROM lag(shared) OVER in_order
         OR sharing_scope IS DISTINCT FROM lag(sharing_scope) OVER in_order
)
SELECT customer_id, business_line, (row_number() OVER in_order)::INT AS version_no, shared,
       sharing_scope, bridge_id, consent_at AS valid_from,
       lead(consent_at) OVER in_order AS valid_to,
       lead(place) OVER in_order IS NULL AS is_current,
       coalesce(lead(place) OVER in_order, total + 1) - place AS decisions
FROM openings
WINDOW in_order AS (PARTITION BY customer_id, business_line ORDER BY place)
