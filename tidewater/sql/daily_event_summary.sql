-- Event count and amount per calendar day and event type for a run of months of one year.
-- Parameters: :year, :first_month, :last_month (int). Reads the table `events`.
SELECT
  event_year,
  event_month,
  event_day,
  event_type,
  COUNT(*) AS event_count,
  SUM(COALESCE(amount, CAST(0 AS DECIMAL(12, 2)))) AS total_amount
FROM events
WHERE event_year = :year
  AND event_month BETWEEN :first_month AND :last_month
GROUP BY event_year, event_month, event_day, event_type
ORDER BY event_year, event_month, event_day, event_type
