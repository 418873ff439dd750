SELECT *, row_number() OVER best AS gmv_rank,
       sum(gmv) OVER best / nullif(sum(gmv) OVER (), 0) AS cumulative_share
FROM (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
             coalesce(sum(price), 0) AS gmv
      FROM sold_items WHERE seller_id IS NOT NULL GROUP BY seller_id)
WINDOW best AS (ORDER BY gmv DESC, seller_id)
