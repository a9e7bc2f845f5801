WITH months AS (
    SELECT DISTINCT date_trunc('month', order_date) AS m, date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS close
    FROM order_lines WHERE order_date IS NOT NULL
),
known AS (
    SELECT m, l.*, row_number() OVER (
        PARTITION BY m, order_number, line_item, CASE WHEN order_number IS NULL THEN l END
        ORDER BY loaded_at DESC, quantity DESC NULLS LAST, order_date DESC NULLS LAST,
                 customer_key DESC NULLS LAST, store_key DESC NULLS LAST, product_key DESC NULLS LAST,
                 currency_code DESC NULLS LAST) AS version
    FROM months JOIN (SELECT DISTINCT * FROM order_lines) l ON loaded_at < close
),
closed AS (
    SELECT m, sum(quantity) AS volume, sum(quantity * unit_price_usd) AS revenue
    FROM known k LEFT JOIN priced_products p ON k.product_key = p.product_key
    WHERE version = 1 AND date_trunc('month', order_date) = m GROUP BY ALL
),
arrivals AS (SELECT order_number, line_item, min(loaded_at) AS first_arrival FROM order_lines WHERE order_number IS NOT NULL GROUP BY ALL),
today AS (
    SELECT m, sum(quantity) AS volume, sum(quantity * unit_price_usd) AS revenue,
           sum(quantity) FILTER (COALESCE(first_arrival, loaded_at) >= close) AS late
    FROM current_lines l JOIN months ON date_trunc('month', order_date) = m
    LEFT JOIN arrivals a ON a.order_number = l.order_number AND a.line_item = l.line_item
    LEFT JOIN priced_products p ON l.product_key = p.product_key
    GROUP BY ALL
)
SELECT CAST(m AS DATE) AS month_start,
       CAST(COALESCE(c.volume, 0) AS BIGINT) AS closed_volume, CAST(COALESCE(c.revenue, 0) AS DECIMAL(38, 2)) AS closed_revenue,
       CAST(COALESCE(t.volume, 0) AS BIGINT) AS current_volume, CAST(COALESCE(t.revenue, 0) AS DECIMAL(38, 2)) AS current_revenue,
       CAST(COALESCE(t.late, 0) AS BIGINT) AS late_volume,
       CAST(COALESCE(t.volume, 0) - COALESCE(c.volume, 0) - COALESCE(t.late, 0) AS BIGINT) AS corrected_volume
FROM closed c FULL JOIN today t USING (m)
