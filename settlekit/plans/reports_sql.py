"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from settlekit.plans.ledger_sql import KEPT_COLLECTIONS_CTE, KEPT_ORDERS_CTE, with_ledger

_KEPT = "WITH RECURSIVE " + KEPT_ORDERS_CTE + "," + KEPT_COLLECTIONS_CTE

_NETS = """,
nets AS (SELECT snapshot_id, order_id, coalesce(sum(collected_amount), 0) AS net
         FROM kept_collections GROUP BY snapshot_id, order_id),
on_ AS (SELECT o.snapshot_id, o.order_id, o.platform, o.price, o.cost, n.net
        FROM kept_orders o LEFT JOIN nets n USING (snapshot_id, order_id))"""


def _rate(num: str, den: str, places: int = 1, out: str = "DECIMAL(5,1)") -> str:
    return f"CAST(CASE WHEN {den} > 0 THEN round({num} * 100 / {den}, {places}) ELSE 0 END AS {out})"


def _m2(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(18,2))"


SNAPSHOT_STATS_SQL = (
    _KEPT
    + """,
o AS (SELECT snapshot_id, count(*) AS orders, coalesce(sum(price), 0) AS expected FROM kept_orders GROUP BY 1),
c AS (SELECT snapshot_id, count(*) AS collections, coalesce(sum(collected_amount), 0) AS collected
      FROM kept_collections GROUP BY 1),
j AS (SELECT coalesce(o.snapshot_id, c.snapshot_id) AS snapshot_id, coalesce(orders, 0) AS orders,
             coalesce(collections, 0) AS collections, coalesce(expected, 0) AS expected,
             coalesce(collected, 0) AS collected
      FROM o FULL JOIN c ON o.snapshot_id = c.snapshot_id)
SELECT snapshot_id, orders, collections, """
    + _m2("expected")
    + " AS total_expected, "
    + _m2("collected")
    + " AS total_collected, "
    + _rate("collected", "expected")
    + " AS collection_rate FROM j"
)

PLATFORM_BREAKDOWN_SQL = (
    _KEPT
    + _NETS
    + """
SELECT snapshot_id, platform, count(*) AS orders, """
    + _m2("sum(price)")
    + " AS expected, "
    + _m2("sum(cost)")
    + " AS cost, "
    + _m2("coalesce(sum(net), 0)")
    + " AS collected, "
    + _rate("coalesce(sum(net), 0)", "sum(price)")
    + " AS rate FROM on_ GROUP BY snapshot_id, platform"
)

PLATFORM_RANKING_SQL = (
    _KEPT
    + _NETS
    + """,
g AS (SELECT snapshot_id, platform, count(DISTINCT order_id) AS orders, sum(price) AS expected,
             coalesce(sum(net), 0) AS collected FROM on_ GROUP BY snapshot_id, platform)
SELECT snapshot_id, platform, orders, """
    + _m2("expected")
    + " AS expected, "
    + _m2("collected")
    + """ AS collected,
       CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY orders DESC, platform) AS INTEGER) AS position
FROM g"""
)

STATUS_DISTRIBUTION_SQL = (
    _KEPT
    + _NETS
    + """,
s AS (SELECT snapshot_id,
             CASE WHEN coalesce(net, 0) = 0 THEN 'unpaid'
                  WHEN coalesce(net, 0) > price + 0.1 THEN 'overpaid' ELSE 'paid' END AS status
      FROM on_),
snaps AS (SELECT DISTINCT snapshot_id FROM on_),
st AS (SELECT * FROM (VALUES ('paid'), ('unpaid'), ('overpaid')) t(status))
SELECT sn.snapshot_id, st.status,
       (SELECT count(*) FROM s WHERE s.snapshot_id = sn.snapshot_id AND s.status = st.status) AS orders
FROM snaps sn CROSS JOIN st"""
)

WEEKLY_TREND_SQL = (
    "WITH "
    + KEPT_ORDERS_CTE
    + """
SELECT snapshot_id, week_number, count(*) AS orders, """
    + _m2("sum(price)")
    + """ AS sales
FROM kept_orders WHERE week_number IS NOT NULL GROUP BY snapshot_id, week_number"""
)

REPORT_KPIS_SQL = with_ledger(
    "SELECT snapshot_id, "
    + ", ".join(
        _m2(f"sum({src})") + f" AS {dst}"
        for src, dst in [
            ("expected_amount", "total_expected"),
            ("original_collected", "total_original"),
            ("total_collection_fee", "total_fees"),
            ("collected_amount", "total_collected"),
            ("returned_amount", "total_returned"),
            ("net_profit", "total_net_profit"),
        ]
    )
    + ", "
    + _rate("sum(collected_amount)", "sum(expected_amount)")
    + """ AS collection_rate,
       count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'unpaid') AS unpaid,
       count(*) FILTER (WHERE status = 'returned') AS returned
FROM ledger GROUP BY snapshot_id"""
)

_ACCOUNT_SUMMARY_SELECT = (
    "SELECT snapshot_id, platform, account_name, count(*) AS orders, "
    + ", ".join(
        _m2(f"sum({src})") + f" AS {dst}"
        for src, dst in [
            ("expected_amount", "expected"),
            ("original_collected", "original"),
            ("total_collection_fee", "fees"),
            ("collected_amount", "collected"),
            ("returned_amount", "returned"),
            ("net_profit", "net_profit"),
        ]
    )
    + " FROM ledger GROUP BY snapshot_id, platform, account_name"
)

ACCOUNT_SUMMARY_SQL = with_ledger(_ACCOUNT_SUMMARY_SELECT)

ADD_RATIOS_SQL = with_ledger(
    "SELECT snapshot_id, platform, account_name, "
    "CASE WHEN expected <> 0 THEN CAST(collected AS DOUBLE) / CAST(expected AS DOUBLE) * 100 ELSE 0.0 END "
    "AS collection_rate, "
    "CASE WHEN expected <> 0 THEN CAST(net_profit AS DOUBLE) / CAST(expected AS DOUBLE) * 100 ELSE 0.0 END "
    "AS profit_margin FROM (" + _ACCOUNT_SUMMARY_SELECT + ") t"
)

RETURNS_AUDIT_SQL = with_ledger(
    """SELECT snapshot_id,
       count(*) FILTER (WHERE status = 'returned' AND physical_receipt_flag = 0) AS returned_not_received,
       count(*) FILTER (WHERE status <> 'returned' AND physical_receipt_flag = 1) AS received_not_returned
FROM ledger GROUP BY snapshot_id"""
)

STATUS_PIVOT_SQL = with_ledger(
    """SELECT snapshot_id, platform, account_name,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'unpaid') AS unpaid,
       count(*) FILTER (WHERE status = 'overpaid') AS overpaid,
       count(*) FILTER (WHERE status = 'returned') AS returned
FROM ledger GROUP BY snapshot_id, platform, account_name"""
)

DOMINANT_PERIOD_SQL = with_ledger(
    """SELECT s.snapshot_id, CAST(coalesce(wk.week_number, 0) AS INTEGER) AS week_number,
       CAST(coalesce(yr.y, year((SELECT CAST(max(created_at) AS DATE) FROM run_snapshots))) AS INTEGER) AS year
FROM snaps s LEFT JOIN wk ON wk.snapshot_id = s.snapshot_id AND wk.r = 1
LEFT JOIN yr ON yr.snapshot_id = s.snapshot_id AND yr.r = 1""",
    """
snaps AS (SELECT DISTINCT snapshot_id FROM ledger),
wk AS (SELECT snapshot_id, week_number,
              row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, week_number) AS r
       FROM ledger WHERE week_number IS NOT NULL GROUP BY snapshot_id, week_number),
yr AS (SELECT snapshot_id, year(order_date) AS y,
              row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, year(order_date)) AS r
       FROM ledger WHERE order_date IS NOT NULL GROUP BY snapshot_id, year(order_date))""",
)

_PROFIT_NO_FEE = "collected_amount - (cost + shipping + commission + tax)"

SUMMARY_STATS_SQL = with_ledger(
    "SELECT snapshot_id, n AS total_orders, "
    + _m2("sales")
    + " AS total_sales, "
    + _m2("collected")
    + " AS total_collected, "
    + _m2("sales - collected")
    + " AS total_uncollected, "
    + _m2("profit")
    + " AS net_profit, "
    + "CAST(CASE WHEN sales <> 0 THEN round(collected * 100 / sales, 2) ELSE 0 END AS DECIMAL(18,2)) AS collection_rate, "
    + "CAST(CASE WHEN sales <> 0 THEN round(profit * 100 / sales, 2) ELSE 0 END AS DECIMAL(18,2)) AS profit_margin, "
    + "CAST(CASE WHEN n > 0 THEN round(sales / n, 2) ELSE 0 END AS DECIMAL(18,2)) AS avg_order_value, "
    + "full_ AS full, partial_ AS partial, uncollected_ AS uncollected, returned_ AS returned FROM g",
    """
comp AS (
  SELECT *, CASE WHEN return_count > 0 AND transaction_count = 0 THEN 'returned'
                 WHEN collected_amount <= 0 THEN 'uncollected'
                 WHEN collected_amount < expected_amount - 0.1 THEN 'partial' ELSE 'full' END AS completeness
  FROM ledger),
g AS (SELECT snapshot_id, count(*) AS n, sum(expected_amount) AS sales, sum(collected_amount) AS collected,
             sum("""
    + _PROFIT_NO_FEE
    + """) AS profit,
             count(*) FILTER (WHERE completeness = 'full') AS full_,
             count(*) FILTER (WHERE completeness = 'partial') AS partial_,
             count(*) FILTER (WHERE completeness = 'uncollected') AS uncollected_,
             count(*) FILTER (WHERE completeness = 'returned') AS returned_
      FROM comp GROUP BY snapshot_id)""",
)

PLATFORM_STATS_SQL = with_ledger(
    "SELECT snapshot_id, platform, count(*) AS total_orders, "
    + _m2("sum(expected_amount)")
    + " AS total_sales, "
    + _m2("sum(collected_amount)")
    + " AS total_collected, "
    + _m2(f"sum({_PROFIT_NO_FEE})")
    + " AS net_profit, "
    + "CAST(CASE WHEN sum(expected_amount) <> 0 THEN round(sum(collected_amount) * 100 / sum(expected_amount), 2) "
    + "ELSE 0 END AS DECIMAL(18,2)) AS collection_rate, "
    + f"CAST(CASE WHEN sum(expected_amount) <> 0 THEN round(sum({_PROFIT_NO_FEE}) * 100 / sum(expected_amount), 2) "
    + "ELSE 0 END AS DECIMAL(18,2)) AS profit_margin FROM ledger GROUP BY snapshot_id, platform"
)

ACCOUNT_KPIS_SQL = """
SELECT count(*) AS accounts, count(DISTINCT platform_name) AS platforms,
       count(*) FILTER (WHERE country = 'SA') AS in_sa,
       count(*) - count(*) FILTER (WHERE country = 'SA') AS elsewhere
FROM seller_accounts"""

PAYMENT_METHOD_PERFORMANCE_SQL = with_ledger(
    """SELECT snapshot_id, payment_method, orders,
       orders * 100.0 / sum(orders) OVER (PARTITION BY snapshot_id) AS order_share,
       sales, avg_order_value, cancelled, cancelled * 100.0 / orders AS cancellation_rate, commission,
       CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY orders DESC, payment_method) AS INTEGER) AS position
FROM (
  SELECT snapshot_id,
         CASE WHEN trim(coalesce(payment_method, '')) = '' THEN 'غير محدد' ELSE payment_method END AS payment_method,
         count(*) AS orders, CAST(sum(expected_amount) AS DECIMAL(18,4)) AS sales,
         avg(CAST(expected_amount AS DOUBLE)) AS avg_order_value,
         count(*) FILTER (WHERE return_count > 0 OR lower(coalesce(salla_status, '')) LIKE '%ملغي%'
                            OR lower(coalesce(salla_status, '')) LIKE '%مسترجع%'
                            OR lower(coalesce(salla_status, '')) LIKE '%canceled%'
                            OR lower(coalesce(salla_status, '')) LIKE '%cancelled%') AS cancelled,
         CAST(sum(commission) AS DECIMAL(18,4)) AS commission
  FROM ledger GROUP BY 1, 2) t"""
)

ITEM_QUANTITIES_SQL = with_ledger(
    """SELECT snapshot_id, platform, account, item_name, CAST(total_qty AS BIGINT) AS total_qty,
       CAST(row_number() OVER (PARTITION BY snapshot_id, platform, account ORDER BY total_qty DESC, item_name)
            AS INTEGER) AS position
FROM g""",
    r"""
parts AS (
  SELECT snapshot_id, platform,
         CASE WHEN trim(coalesce(account_name, '')) = '' THEN 'غير محدد' ELSE account_name END AS account,
         trim(p) AS part
  FROM ledger, unnest(string_split(coalesce(items_summary, ''), ' | ')) AS u(p)
),
items AS (
  SELECT snapshot_id, platform, account,
         CASE WHEN regexp_matches(part, '(?i)^(.+?)\s+x(\d+)$')
              THEN trim(regexp_extract(part, '(?i)^(.+?)\s+x(\d+)$', 1)) ELSE part END AS item_name,
         CASE WHEN regexp_matches(part, '(?i)^(.+?)\s+x(\d+)$')
              THEN CAST(regexp_extract(part, '(?i)^(.+?)\s+x(\d+)$', 2) AS BIGINT) ELSE 1 END AS qty
  FROM parts WHERE part <> ''
),
g AS (SELECT snapshot_id, platform, account, item_name, sum(qty) AS total_qty FROM items GROUP BY ALL)""",
)

INGEST_AUDIT_SQL = (
    _KEPT
    + """,
a AS (
  SELECT 'orders' AS table_name, s.snapshot_id, s.source_file, count(*) AS extracted,
         count(k.seq) AS kept
  FROM shop_orders s LEFT JOIN kept_orders k ON k.seq = s.seq GROUP BY s.snapshot_id, s.source_file
  UNION ALL
  SELECT 'collections', s.snapshot_id, s.source_file, count(*), count(k.seq)
  FROM payouts s LEFT JOIN kept_collections k ON k.seq = s.seq GROUP BY s.snapshot_id, s.source_file
)
SELECT table_name, snapshot_id, source_file, extracted, kept, extracted - kept AS duplicates FROM a"""
)
