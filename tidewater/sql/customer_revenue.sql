-- Buyers of one year with purchase count, event revenue and order revenue.
-- Purchases are totalled per customer first, so names join one row per buyer.
-- An order's total is added once per purchase event paired with it.
-- Parameters: :year (int). Reads `events`, `orders`, `customers`.
FROM events
|> WHERE event_type = 'PURCHASE' AND event_year = :year
|> SELECT customer_id, order_id, amount
|> LEFT JOIN (SELECT order_id, total_amount FROM orders) USING (order_id)
|> AGGREGATE
     COUNT(*) AS purchase_events,
     SUM(amount) AS event_revenue,
     SUM(total_amount) AS order_revenue
   GROUP BY customer_id
|> JOIN (SELECT customer_id, customer_name, region FROM customers) USING (customer_id)
|> SELECT customer_id, customer_name, region, purchase_events, event_revenue, order_revenue
|> ORDER BY event_revenue DESC NULLS LAST
