SELECT mean_installments FROM large_order_installments
