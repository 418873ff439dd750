SELECT * EXCLUDE (shipping_limit_at) FROM order_items_enriched
