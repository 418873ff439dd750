SELECT count(DISTINCT seller_id) AS active_sellers FROM sold_items
           WHERE quarter_start = '2018-01-01'
