SELECT level, name, count(*) AS items, coalesce(sum(price), 0) AS gmv,
       items / (SELECT count(*) FROM sold_items) AS item_share,
       gmv / (SELECT nullif(sum(price), 0) FROM sold_items) AS gmv_share,
       coalesce(sum(freight_value), 0) / nullif(gmv, 0) AS freight_ratio,
       row_number() OVER (PARTITION BY level ORDER BY gmv DESC, name) AS gmv_rank
FROM (SELECT *, unnest(['category', 'department']) AS level, unnest([category, department]) AS name
      FROM sold_items)
GROUP BY level, name
