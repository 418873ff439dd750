SELECT *, purchased_at_sao_paulo::DATE AS purchase_date,
       date_trunc('month', purchase_date)::DATE AS month_start,
       date_trunc('quarter', purchase_date)::DATE AS quarter_start,
       year(purchase_date) AS purchase_year,
       coalesce(customer_region, 'Unknown') AS region
FROM fct_orders
