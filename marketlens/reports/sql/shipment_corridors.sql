SELECT seller_state, customer_state, is_intra_state, count(*) AS items,
       items / (SELECT count(*) FROM sold_items) AS share,
       (SELECT avg((NOT is_intra_state)::INT) FROM sold_items) AS inter_state_share
FROM sold_items
GROUP BY seller_state, customer_state, is_intra_state
