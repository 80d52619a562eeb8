SELECT DISTINCT ON (customer_id, business_line) *
FROM customer_consents
ORDER BY consent_at DESC NULLS LAST, bridge_id DESC
