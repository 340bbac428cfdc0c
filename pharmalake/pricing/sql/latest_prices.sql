SELECT * EXCLUDE (is_first_price, is_last_price, dollar_change, percent_change, change_type)
FROM product_price_history
WHERE is_last_price
