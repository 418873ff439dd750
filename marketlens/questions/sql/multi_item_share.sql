SELECT multi_item_rate FROM basket_composition
