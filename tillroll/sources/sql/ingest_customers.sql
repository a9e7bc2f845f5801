SELECT * FROM customers
WHERE customer_key IS NOT NULL
  AND customer_key IN (SELECT customer_key FROM customers GROUP BY customer_key HAVING count(*) = 1)
