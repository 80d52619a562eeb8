SELECT customer_id, name, region, birth_date, sharing_scope AS tier,
       CASE WHEN coalesce(monthly_income, 0) < 2000 THEN '< 2K€'
            WHEN monthly_income < 4000 THEN '2K - 4K€'
            WHEN monthly_income < 7000 THEN '4K - 7K€'
            WHEN monthly_income < 10000 THEN '7K - 10K€'
            ELSE '> 10K€' END AS income_bracket
FROM bank_customers JOIN {{current_decisions}} d USING (customer_id)
WHERE business_line = 'wealth' AND consent AND segment ILIKE 'premium'
