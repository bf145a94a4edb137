"""DuckDB statements of what the stored layouts must read back as."""

WRITE_BY_DAY_CHECK_SQL = """
SELECT signup_date, COUNT(*)::BIGINT AS row_count FROM shop_customers GROUP BY 1
"""

WRITE_BY_MONTH_CHECK_SQL = """
SELECT date_trunc('month', order_date)::DATE AS order_month, COUNT(*)::BIGINT AS row_count,
       SUM(total_amount)::DECIMAL(22,2) AS total
FROM shop_orders GROUP BY 1
"""

WRITE_BY_COLUMNS_CHECK_SQL = """
SELECT event_year::INTEGER AS event_year, event_month::INTEGER AS event_month,
       event_day::INTEGER AS event_day, COUNT(*)::BIGINT AS row_count
FROM shop_events GROUP BY 1, 2, 3
"""

VALIDATE_EXPORT_CHECK_SQL = """
SELECT batch_id, COUNT(*)::BIGINT AS expected_rows, COUNT(*)::BIGINT AS exported_rows, true AS valid
FROM shop_events WHERE event_year = 2026 AND event_month = 1 GROUP BY 1
"""

COMPACT_FILES_CHECK_SQL = """
SELECT event_year::INTEGER AS event_year, event_month::INTEGER AS event_month,
       event_day::INTEGER AS event_day, COUNT(*)::BIGINT AS row_count
FROM shop_events WHERE event_year = 2026 AND event_month = 1 GROUP BY 1, 2, 3
"""
