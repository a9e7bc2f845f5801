SELECT * FROM priced_products
