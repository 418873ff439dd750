SELECT * FROM ordered_items WHERE is_completed
