SELECT * FROM stores
WHERE store_key IS NOT NULL
  AND store_key IN (SELECT store_key FROM stores GROUP BY store_key HAVING count(*) = 1)
  AND (square_meters IS NULL OR square_meters >= 1)
