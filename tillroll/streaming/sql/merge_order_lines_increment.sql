SELECT * FROM current_lines WHERE order_number IS NOT NULL
