SELECT * EXCLUDE (canceled_orders) FROM category_cancellation_rates
