WITH people AS (
    SELECT strftime(timezone('America/Sao_Paulo', timezone('UTC', first_purchased_at)), '%Y-%m')
               AS first_month,
           is_repeat_buyer
    FROM dim_customers WHERE customer_unique_id IS NOT NULL
)
SELECT coalesce(first_month, 'all') AS cohort, count(*) AS customers,
       count(*) FILTER (is_repeat_buyer) AS repeat_buyers, avg(is_repeat_buyer::INT) AS repeat_rate
FROM people
GROUP BY ROLLUP (first_month)
HAVING grouping(first_month) = 1 OR first_month IS NOT NULL
