SELECT * EXCLUDE (measured_orders) FROM handoff_by_seller_state
