SELECT o.order_id, order_status, i.*, p.*, r.*
FROM raw_orders o,
LATERAL (SELECT count(*) AS items, count(DISTINCT seller_id) AS sellers,
                coalesce(sum(price), 0) AS price_total,
                coalesce(sum(freight_value), 0) AS freight_total
         FROM raw_order_items WHERE order_id = o.order_id) i,
LATERAL (SELECT count(*) AS payments, coalesce(sum(payment_value), 0) AS paid_total
         FROM raw_order_payments WHERE order_id = o.order_id) p,
LATERAL (SELECT count(*) AS reviews, avg(review_score) AS mean_score
         FROM kept_reviews WHERE order_id = o.order_id) r
