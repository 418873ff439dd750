SELECT top_sellers, share FROM seller_concentration WHERE period = 'all' AND top_pct = 10
