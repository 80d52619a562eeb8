WITH assets AS (
    SELECT customer_id, count(*) AS portfolios,
           count(*) FILTER (currency IS DISTINCT FROM 'EUR') AS unconverted,
           coalesce(sum(balance) FILTER (currency = 'EUR'), 0)::DECIMAL(28, 2) AS total_aum_eur
    FROM customer_holdings WHERE business_line = 'wealth' GROUP BY customer_id
)
SELECT DISTINCT lower(user_email) AS user_email, customer_id, name, portfolios, unconverted,
       total_aum_eur, format('{:,} €', round_even(total_aum_eur, 0)::BIGINT) AS aum_label
FROM customer_access JOIN bank_customers USING (customer_id) JOIN assets USING (customer_id)
WHERE business_line = 'wealth' AND user_email <> ''
