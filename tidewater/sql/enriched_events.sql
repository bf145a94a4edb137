-- One month of events with the customer's and the product's name.
-- Events of unknown customers drop out; an unknown product leaves its name empty.
-- Parameters: :year (int), :month (int). Reads `events`, `customers`, `products`.
FROM events
|> WHERE event_year = :year AND event_month = :month
|> SELECT event_date, event_id, customer_id, product_id, event_type, quantity, amount
|> JOIN (SELECT customer_id, customer_name FROM customers) USING (customer_id)
|> LEFT JOIN (SELECT product_id, product_name FROM products) USING (product_id)
|> SELECT event_date, event_id, customer_name, event_type, product_name, quantity, amount
|> ORDER BY event_date, event_id
