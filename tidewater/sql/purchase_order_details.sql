-- Purchase events of a run of months beside the order line they record.
-- Order and line must carry the event's date; whatever lacks a partner drops out.
-- Parameters: :year, :first_month, :last_month (int).
-- Reads `events`, `order_items`, `orders`, `customers`, `products`.
WITH purchases AS (
  SELECT event_date, event_year, event_month, event_day, order_id, customer_id, product_id,
         quantity AS event_qty, amount AS event_amount
  FROM events
  WHERE event_type = 'PURCHASE'
    AND event_year = :year
    AND event_month BETWEEN :first_month AND :last_month
),
lines AS (
  SELECT order_id, product_id, order_date AS event_date, qty, unit_price,
         qty * unit_price AS order_line_total
  FROM order_items
),
placed AS (
  SELECT order_id, customer_id, order_date AS event_date, status FROM orders
)
FROM purchases
|> JOIN lines USING (order_id, product_id, event_date)
|> JOIN placed USING (order_id, customer_id, event_date)
|> JOIN (SELECT customer_id, customer_name, region FROM customers) USING (customer_id)
|> JOIN (SELECT product_id, product_name FROM products) USING (product_id)
|> SELECT event_date, event_year, event_month, event_day, order_id, customer_name, region,
          product_name, qty, unit_price, event_qty, event_amount, order_line_total, status
|> ORDER BY event_date, order_id, product_name
