WITH speed AS (
    SELECT month_start, avg(delivery_time_days) AS mean_delivery_days,
           avg(carrier_handoff_days) AS mean_handoff_days
    FROM dated_orders WHERE is_delivered GROUP BY month_start
), ladders AS (
    SELECT month_start, list(gmv ORDER BY gmv DESC) AS ladder
    FROM (SELECT month_start, coalesce(sum(price), 0) AS gmv FROM sold_items
          WHERE seller_id IS NOT NULL GROUP BY month_start, seller_id)
    GROUP BY month_start
)
SELECT month_start, coalesce(gmv, 0) AS gmv, coalesce(tov, 0) AS tov, aov,
       coalesce(completed_orders, 0) AS completed_orders, cancellation_rate, punctual.on_time_rate,
       mean_delivery_days, mean_handoff_days, csat, dissatisfaction_rate, repeat_rate,
       freight_ratio,
       coverage AS review_coverage, coalesce(active.active_sellers, 0) AS active_sellers,
       coalesce(list_sum(ladder[1:len(ladder) // 10]), 0) / nullif(list_sum(ladder), 0)
           AS top_seller_share,
       coalesce(new_customers, 0) AS new_customers
FROM (SELECT month_start, 'month' AS grain, month_start AS period_start FROM reporting_months)
LEFT JOIN revenue_by_period USING (grain, period_start)
LEFT JOIN orders_and_cancellations USING (grain, period_start)
LEFT JOIN on_time_rate punctual USING (grain, period_start)
LEFT JOIN satisfaction_by_period USING (grain, period_start)
LEFT JOIN review_coverage USING (grain, period_start)
LEFT JOIN active_sellers active USING (grain, period_start)
LEFT JOIN new_and_returning_customers USING (month_start)
LEFT JOIN speed USING (month_start)
LEFT JOIN ladders USING (month_start)
LEFT JOIN repeat_purchase_rate ON cohort = strftime(month_start, '%Y-%m')
