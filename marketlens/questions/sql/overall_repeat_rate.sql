SELECT repeat_rate FROM repeat_purchase_rate WHERE cohort = 'all'
