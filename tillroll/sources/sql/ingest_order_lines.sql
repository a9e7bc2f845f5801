SELECT order_number, line_item, order_date, customer_key, store_key, product_key, quantity,
       upper(trim(currency_code)) AS currency_code, loaded_at
FROM current_lines
WHERE order_number IS NOT NULL AND product_key IS NOT NULL AND quantity IS NOT NULL AND quantity >= 1
