SELECT quarter_start, is_intra_state, count(*) AS orders, avg(delivery_time_days) AS mean_days
FROM (SELECT DISTINCT order_id, quarter_start, is_intra_state, delivery_time_days
    FROM ordered_items)
WHERE is_intra_state IS NOT NULL AND delivery_time_days IS NOT NULL
GROUP BY ALL
