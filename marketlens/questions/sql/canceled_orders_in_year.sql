SELECT count(*) AS orders FROM dated_orders WHERE is_canceled AND purchase_year = 2017
