"""Data-quality reports: calendar drift, late arrival, reconciliation,
purchase matching, orphaned references and load parity.

Reference checks aggregate the referencing side to one row per value before
joining it to the distinct ids of the referenced table, so a hot value costs
one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import PURCHASE, line_total, micros_between, whole_seconds
from tidewater.operators.dedup import distinct_events

DAY_MICROS = 86_400 * 1_000_000


def calendar_consistency_check(events: DataFrame) -> DataFrame:
    """Events whose stored calendar columns disagree with ``event_ts`` or each other.

    The first problem that applies is reported: ``missing_ts``,
    ``date_mismatch`` (``event_date`` is not the date of ``event_ts``) or
    ``parts_mismatch`` (year, month or day differ from ``event_date``).
    """
    problem = (
        F.when(F.col("event_ts").isNull(), F.lit("missing_ts"))
        .when(F.col("event_date") != F.to_date("event_ts"), F.lit("date_mismatch"))
        .when(
            (F.col("event_year") != F.year("event_date"))
            | (F.col("event_month") != F.month("event_date"))
            | (F.col("event_day") != F.dayofmonth("event_date")),
            F.lit("parts_mismatch"),
        )
    )
    cols = ["event_id", "event_ts", "event_date", "event_year", "event_month", "event_day"]
    delivery = [c for c in ("ingested_at", "batch_id") if c in events.columns]
    once = distinct_events(events.select(*cols, *delivery))
    return once.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *cols, "problem"
    )


CALENDAR_CONSISTENCY_CHECK_SQL = """
SELECT event_id, event_ts, event_date, event_year::INTEGER AS event_year,
       event_month::INTEGER AS event_month, event_day::INTEGER AS event_day,
       CASE WHEN event_ts IS NULL THEN 'missing_ts'
            WHEN event_date <> event_ts::DATE THEN 'date_mismatch'
            WHEN event_year <> year(event_date) OR event_month <> month(event_date)
              OR event_day <> day(event_date) THEN 'parts_mismatch' END AS problem
FROM (SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1)
WHERE event_ts IS NULL OR event_date <> event_ts::DATE OR event_year <> year(event_date)
   OR event_month <> month(event_date) OR event_day <> day(event_date)
"""


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per delivery batch: rows, rows arriving over a day late, and the worst delay."""
    late = micros_between("event_ts", "ingested_at") > DAY_MICROS
    return events.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(whole_seconds("event_ts", "ingested_at")).alias("max_delay_seconds"),
    )


LATE_ARRIVAL_REPORT_CHECK_SQL = """
SELECT batch_id, COUNT(*)::BIGINT AS rows,
       COUNT(CASE WHEN ingested_at - event_ts > INTERVAL 24 HOUR THEN 1 END)::BIGINT AS late_rows,
       MAX(floor(epoch_us(ingested_at - event_ts) / 1000000))::BIGINT AS max_delay_seconds
FROM shop_events GROUP BY 1
"""


def order_total_reconciliation(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each order's stated total against the exact sum of its lines, classified."""
    lines = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_total("qty", "unit_price")).alias("lines_total"),
        F.max((F.col("qty").isNull() | F.col("unit_price").isNull()).cast("int")).alias("_gap"),
    )
    heads = orders.dropDuplicates(["order_id"]).select(
        "order_id", "tenant_id", F.col("total_amount").alias("stated_total")
    )
    joined = heads.join(lines, "order_id", "left")
    count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    difference = F.col("stated_total") - F.col("lines_total")
    status = (
        F.when(count == 0, F.lit("no_lines"))
        .when(F.col("stated_total").isNull(), F.lit("no_total"))
        .when(F.col("_gap") == 1, F.lit("incomplete"))
        .when(difference == 0, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "order_id",
        "tenant_id",
        count.alias("line_count"),
        "lines_total",
        "stated_total",
        difference.alias("difference"),
        status.alias("status"),
    )


ORDER_TOTAL_RECONCILIATION_CHECK_SQL = """
WITH h AS (SELECT DISTINCT ON (order_id) order_id, tenant_id, total_amount FROM shop_orders),
     l AS (SELECT order_id, COUNT(*) AS line_count, SUM(qty * unit_price) AS lines_total,
                  MAX(CASE WHEN qty IS NULL OR unit_price IS NULL THEN 1 ELSE 0 END) AS gap
           FROM shop_order_lines GROUP BY 1)
SELECT h.order_id, h.tenant_id, COALESCE(l.line_count, 0)::BIGINT AS line_count,
       l.lines_total::DECIMAL(31,2) AS lines_total, h.total_amount AS stated_total,
       (h.total_amount - l.lines_total)::DECIMAL(32,2) AS difference,
       CASE WHEN COALESCE(l.line_count, 0) = 0 THEN 'no_lines'
            WHEN h.total_amount IS NULL THEN 'no_total'
            WHEN l.gap = 1 THEN 'incomplete'
            WHEN h.total_amount - l.lines_total = 0 THEN 'match'
            ELSE 'mismatch' END AS status
FROM h LEFT JOIN l USING (order_id)
"""


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.distinct().withColumn(name, F.lit(True))


def purchase_match_diagnostics(
    events: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Why each purchase event naming an order does or does not match its order line.

    Reasons, first that applies: ``unknown_customer``, ``no_order``,
    ``other_customer``, ``date_mismatch``, ``no_line``, ``unknown_product``,
    else ``matched``. An event is ``matched`` exactly when
    ``purchase_order_details`` pairs it with at least one row. Each reference
    becomes a flag from a left join against the distinct keys it needs.
    """
    naming_order = (F.col("event_type") == PURCHASE) & F.col("order_id").isNotNull()
    ev = distinct_events(events.where(naming_order)).select("event_id", "order_id", "customer_id", "product_id", "event_date")
    cust = _flag(customers.select(F.col("customer_id").alias("_cc")), "_cust")
    any_order = _flag(orders.select(F.col("order_id").alias("_ao")), "_order")
    own_order = _flag(
        orders.select(F.col("order_id").alias("_oo"), F.col("customer_id").alias("_oc")), "_own"
    )
    dated_order = _flag(
        orders.select(
            F.col("order_id").alias("_do"),
            F.col("customer_id").alias("_dc"),
            F.col("order_date").alias("_dd"),
        ),
        "_dated",
    )
    line = _flag(
        order_lines.select(
            F.col("order_id").alias("_lo"),
            F.col("product_id").alias("_lp"),
            F.col("order_date").alias("_ld"),
        ),
        "_line",
    )
    prod = _flag(products.select(F.col("product_id").alias("_pp")), "_prod")
    c = F.col
    j = (
        ev.join(cust, c("customer_id") == c("_cc"), "left")
        .join(any_order, c("order_id") == c("_ao"), "left")
        .join(own_order, (c("order_id") == c("_oo")) & (c("customer_id") == c("_oc")), "left")
        .join(
            dated_order,
            (c("order_id") == c("_do")) & (c("customer_id") == c("_dc")) & (c("event_date") == c("_dd")),
            "left",
        )
        .join(
            line,
            (c("order_id") == c("_lo")) & (c("product_id") == c("_lp")) & (c("event_date") == c("_ld")),
            "left",
        )
        .join(prod, c("product_id") == c("_pp"), "left")
    )
    reason = (
        F.when(F.col("_cust").isNull(), F.lit("unknown_customer"))
        .when(F.col("_order").isNull(), F.lit("no_order"))
        .when(F.col("_own").isNull(), F.lit("other_customer"))
        .when(F.col("_dated").isNull(), F.lit("date_mismatch"))
        .when(F.col("_line").isNull(), F.lit("no_line"))
        .when(F.col("_prod").isNull(), F.lit("unknown_product"))
        .otherwise(F.lit("matched"))
    )
    return j.select("event_id", "order_id", "customer_id", "event_date", reason.alias("reason"))


PURCHASE_MATCH_DIAGNOSTICS_CHECK_SQL = """
WITH e AS (SELECT event_id, order_id, customer_id, product_id, event_date
           FROM (SELECT * FROM shop_events WHERE event_type = 'PURCHASE' AND order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, batch_id) = 1))
SELECT event_id, order_id, customer_id, event_date,
  CASE WHEN NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = e.customer_id) THEN 'unknown_customer'
       WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id) THEN 'no_order'
       WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id
                          AND o.customer_id = e.customer_id) THEN 'other_customer'
       WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id
                          AND o.customer_id = e.customer_id AND o.order_date = e.event_date) THEN 'date_mismatch'
       WHEN NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.order_id = e.order_id
                          AND l.product_id = e.product_id AND l.order_date = e.event_date) THEN 'no_line'
       WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = e.product_id) THEN 'unknown_product'
       ELSE 'matched' END AS reason
FROM e
"""


def _reference_values(df: DataFrame, refs: list[tuple[str, str, str]]) -> DataFrame:
    """(reference, target, value, rows) for the id columns of one table, in one scan.

    Each row is unpivoted into one (reference, value) pair per reference and
    aggregated per value with map-side partial counts.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("reference"), F.lit(target).alias("target"), F.col(col).alias("v"))
                for name, col, target in refs
            ]
        )
    ).alias("_p")
    return (
        df.select(pairs)
        .select("_p.*")
        .where(F.col("v").isNotNull())
        .groupBy("reference", "target", "v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def orphan_reference_check(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Rows and distinct values of every id reference that point at no row.

    Each referencing table is scanned once; its references are counted per
    value, then matched against the distinct ids of the referenced tables,
    tagged by table, in a single join.
    """
    values = (
        _reference_values(orders, [("orders.customer_id", "customer_id", "customers")])
        .unionByName(
            _reference_values(
                order_lines,
                [
                    ("order_lines.order_id", "order_id", "orders"),
                    ("order_lines.product_id", "product_id", "products"),
                ],
            )
        )
        .unionByName(
            _reference_values(
                events,
                [
                    ("events.customer_id", "customer_id", "customers"),
                    ("events.product_id", "product_id", "products"),
                    ("events.order_id", "order_id", "orders"),
                ],
            )
        )
    )
    ids = (
        customers.select(F.lit("customers").alias("target"), F.col("customer_id").alias("v"))
        .unionByName(products.select(F.lit("products").alias("target"), F.col("product_id").alias("v")))
        .unionByName(orders.select(F.lit("orders").alias("target"), F.col("order_id").alias("v")))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    names = [
        "orders.customer_id",
        "order_lines.order_id",
        "order_lines.product_id",
        "events.customer_id",
        "events.product_id",
        "events.order_id",
    ]
    every = values.sparkSession.createDataFrame([(n,) for n in names], "reference string")
    counted = (
        values.join(ids, ["target", "v"], "left")
        .groupBy("reference")
        .agg(
            F.sum("_n").cast("bigint").alias("referencing_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias("orphan_rows"),
            F.count(F.when(F.col("_hit").isNull(), F.lit(1))).alias("orphan_values"),
        )
    )
    return every.join(counted, "reference", "left").select(
        "reference",
        F.coalesce("referencing_rows", F.lit(0)).cast("bigint").alias("referencing_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
    )


ORPHAN_REFERENCE_CHECK_SQL = """
WITH r(reference, v, hit) AS (
  SELECT 'orders.customer_id', customer_id, customer_id IN (SELECT customer_id FROM shop_customers) FROM shop_orders WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'order_lines.order_id', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM shop_order_lines WHERE order_id IS NOT NULL
  UNION ALL SELECT 'order_lines.product_id', product_id, product_id IN (SELECT product_id FROM shop_products) FROM shop_order_lines WHERE product_id IS NOT NULL
  UNION ALL SELECT 'events.customer_id', customer_id, customer_id IN (SELECT customer_id FROM shop_customers) FROM shop_events WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'events.product_id', product_id, product_id IN (SELECT product_id FROM shop_products) FROM shop_events WHERE product_id IS NOT NULL
  UNION ALL SELECT 'events.order_id', order_id, order_id IN (SELECT order_id FROM shop_orders) FROM shop_events WHERE order_id IS NOT NULL)
SELECT reference, COUNT(*)::BIGINT AS referencing_rows,
       COUNT(CASE WHEN NOT hit THEN 1 END)::BIGINT AS orphan_rows,
       COUNT(DISTINCT CASE WHEN NOT hit THEN v END)::BIGINT AS orphan_values
FROM r GROUP BY 1
"""


def parity_check(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts and money totals per tenant and day, source against target.

    A NULL order date forms its own group on each side and the two NULL groups
    match each other (null-safe join keys).
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("tenant_id", "order_date").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"), F.sum("total_amount").alias(f"{tag}_total")
        )

    s = side(source, "source").withColumnRenamed("tenant_id", "_st").withColumnRenamed("order_date", "_sd")
    t = side(target, "target")
    j = s.join(
        t,
        F.col("_st").eqNullSafe(F.col("tenant_id")) & F.col("_sd").eqNullSafe(F.col("order_date")),
        "full",
    )
    src_rows = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    tgt_rows = F.coalesce("target_rows", F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce("_st", "tenant_id").alias("tenant_id"),
        F.coalesce("_sd", "order_date").alias("order_date"),
        src_rows.alias("source_rows"),
        tgt_rows.alias("target_rows"),
        "source_total",
        "target_total",
        ((src_rows == tgt_rows) & F.col("source_total").eqNullSafe(F.col("target_total"))).alias("matched"),
    )


PARITY_CHECK_SQL = """
WITH s AS (SELECT tenant_id, order_date, COUNT(*) AS n, SUM(total_amount) AS t FROM shop_orders GROUP BY 1, 2),
     d AS (SELECT tenant_id, order_date, COUNT(*) AS n, SUM(total_amount) AS t
           FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1, 2)
SELECT COALESCE(s.tenant_id, d.tenant_id) AS tenant_id, COALESCE(s.order_date, d.order_date) AS order_date,
       COALESCE(s.n, 0)::BIGINT AS source_rows, COALESCE(d.n, 0)::BIGINT AS target_rows,
       s.t::DECIMAL(22,2) AS source_total, d.t::DECIMAL(22,2) AS target_total,
       (COALESCE(s.n, 0) = COALESCE(d.n, 0) AND s.t IS NOT DISTINCT FROM d.t) AS matched
FROM s FULL JOIN d ON s.tenant_id IS NOT DISTINCT FROM d.tenant_id
                  AND s.order_date IS NOT DISTINCT FROM d.order_date
"""
