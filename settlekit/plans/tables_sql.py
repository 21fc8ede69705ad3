"""Reference SQL (DuckDB dialect) stating what the snapshot, account and export jobs return."""

from settlekit.plans.ledger_sql import (
    KEPT_COLLECTIONS_CTE,
    KEPT_ORDERS_CTE,
    REGISTERED_SCANS_CTE,
    with_ledger,
)

_ACTIVE = "(SELECT coalesce(max(snapshot_id), 0) FROM run_snapshots)"
_AS_OF = "(SELECT CAST(max(created_at) AS DATE) FROM run_snapshots)"

SELECT_SNAPSHOT_SQL = (
    "WITH "
    + KEPT_ORDERS_CTE
    + f"\nSELECT snapshot_id, order_id, seq, price FROM kept_orders WHERE snapshot_id = {_ACTIVE}"
)

OPEN_SNAPSHOT_SQL = """
WITH nxt AS (SELECT max(created_at) + INTERVAL 7 DAY AS t FROM run_snapshots)
SELECT snapshot_id, label, week_number, year, created_at, notes FROM run_snapshots
UNION ALL
SELECT (SELECT coalesce(max(snapshot_id) + 1, 1) FROM run_snapshots),
       'أسبوع ' || CAST(weekofyear(t) AS VARCHAR) || ' - ' || CAST(year(t) AS VARCHAR),
       CAST(weekofyear(t) AS INTEGER), CAST(year(t) AS INTEGER), t, ''
FROM nxt"""

RESET_SNAPSHOT_SQL = f"""
SELECT 'orders' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE snapshot_id IS DISTINCT FROM {_ACTIVE}) AS rows_after FROM shop_orders
UNION ALL
SELECT 'collections', count(*), count(*) FILTER (WHERE snapshot_id IS DISTINCT FROM {_ACTIVE}) FROM payouts
UNION ALL
SELECT 'snapshots', count(*), count(*) FROM run_snapshots"""

SEARCH_ACCOUNTS_SQL = """
SELECT account_id, platform_name, account_name, country,
       CAST(coalesce(fixed_shipping_cost, 0) AS DECIMAL(18,4)) AS fixed_shipping_cost,
       coalesce(cost_includes_tax, false) AS cost_includes_tax,
       CAST(row_number() OVER (ORDER BY platform_name, account_name, account_id) AS INTEGER) AS position
FROM seller_accounts"""

REGISTER_PLATFORMS_SQL = """
SELECT platform_name, CAST(coalesce(commission_rate, 0) AS DECIMAL(9,6)) AS commission_rate,
       CAST(coalesce(tax_rate, 0) AS DECIMAL(9,6)) AS tax_rate,
       CAST(coalesce(shipping_default, 0) AS DECIMAL(18,4)) AS shipping_default
FROM platform_rates
UNION ALL
SELECT DISTINCT a.platform_name, CAST(0 AS DECIMAL(9,6)), CAST(0 AS DECIMAL(9,6)), CAST(0 AS DECIMAL(18,4))
FROM seller_accounts a WHERE a.platform_name NOT IN (SELECT platform_name FROM platform_rates)"""

ATTACH_COUNTRY_SQL = (
    "WITH "
    + KEPT_ORDERS_CTE
    + r""",
by_name AS (SELECT account_name, arg_max({'c': country}, account_id).c AS c FROM seller_accounts GROUP BY account_name)
SELECT o.snapshot_id, o.order_id, o.account_name,
       CASE WHEN coalesce(regexp_replace(b.c, '^\s+|\s+$', '', 'g'), '') <> '' THEN b.c ELSE 'SA' END AS country
FROM kept_orders o LEFT JOIN by_name b ON b.account_name = o.account_name"""
)

APPLY_PLATFORM_RATES_SQL = (
    "WITH "
    + KEPT_ORDERS_CTE
    + """
SELECT o.snapshot_id, o.order_id,
       CAST(CASE WHEN p.platform_name IS NOT NULL AND o.commission = 0
                 THEN round(o.price * coalesce(p.commission_rate, 0), 4) ELSE o.commission END AS DECIMAL(18,4)) AS commission,
       CAST(CASE WHEN p.platform_name IS NOT NULL AND o.tax = 0
                 THEN round(o.price * coalesce(p.tax_rate, 0), 4) ELSE o.tax END AS DECIMAL(18,4)) AS tax,
       CAST(CASE WHEN p.platform_name IS NOT NULL AND o.shipping = 0
                 THEN coalesce(p.shipping_default, 0) ELSE o.shipping END AS DECIMAL(18,4)) AS shipping
FROM kept_orders o LEFT JOIN platform_rates p ON p.platform_name = o.platform"""
)

APPLY_ACCOUNT_RULES_SQL = (
    "WITH "
    + KEPT_ORDERS_CTE
    + """
SELECT o.snapshot_id, o.order_id,
       CAST(CASE WHEN a.account_id IS NOT NULL AND o.shipping = 0 THEN coalesce(a.fixed_shipping_cost, 0)
                 ELSE o.shipping END AS DECIMAL(18,4)) AS shipping,
       CAST(CASE WHEN a.account_id IS NOT NULL AND coalesce(a.cost_includes_tax, false) THEN 0
                 ELSE o.tax END AS DECIMAL(18,4)) AS tax
FROM kept_orders o
LEFT JOIN seller_accounts a ON a.platform_name = o.platform AND a.account_name = o.account_name"""
)

ADD_CALENDAR_SQL = (
    "WITH "
    + KEPT_ORDERS_CTE
    + """
SELECT snapshot_id, order_id, CAST(weekofyear(order_date) AS INTEGER) AS week_number,
       CAST(year(order_date) AS INTEGER) AS year
FROM kept_orders"""
)

WRITE_SNAPSHOT_SQL = (
    "WITH RECURSIVE "
    + KEPT_ORDERS_CTE
    + ","
    + KEPT_COLLECTIONS_CTE
    + """
SELECT 'orders' AS table_name, snapshot_id, count(*) AS row_count,
       CAST(coalesce(sum(price), 0) AS DECIMAL(18,4)) AS amount_total FROM kept_orders GROUP BY snapshot_id
UNION ALL
SELECT 'collections', snapshot_id, count(*), CAST(coalesce(sum(collected_amount), 0) AS DECIMAL(18,4))
FROM kept_collections GROUP BY snapshot_id"""
)

EXPORT_BY_ACCOUNT_SQL = with_ledger(
    """SELECT snapshot_id, platform, account_name,
       count(*) AS orders, CAST(coalesce(sum(collected_amount), 0) AS DECIMAL(18,4)) AS collected_amount
FROM ledger GROUP BY 1, 2, 3"""
)

ORDERED_LEDGER_SQL = with_ledger(
    f"""SELECT snapshot_id, order_id, platform, account_name, order_date, status, net_profit,
       CAST(row_number() OVER (PARTITION BY snapshot_id
            ORDER BY platform, account_name, order_date NULLS FIRST, order_id) AS INTEGER) AS position
FROM ledger WHERE snapshot_id = {_ACTIVE}"""
)

RECENT_RETURNS_SQL = (
    "WITH "
    + REGISTERED_SCANS_CTE
    + """
SELECT tracking_id, first_scanned_at, notes, (SELECT count(*) FROM registered) AS total,
       CAST(row_number() OVER (ORDER BY first_scanned_at DESC, tracking_id) AS INTEGER) AS position
FROM registered ORDER BY first_scanned_at DESC, tracking_id LIMIT 50"""
)

_KPI_ROWS = f"""
kpi_g AS (
  SELECT snapshot_id, count(*) AS total_orders, sum(expected_amount) AS sales, sum(collected_amount) AS collected,
         sum(net_profit) AS profit, count(*) FILTER (WHERE status = 'paid') AS paid_count,
         count(*) FILTER (WHERE status = 'unpaid') AS unpaid_count
  FROM ledger GROUP BY snapshot_id),
kpi_wk AS (SELECT snapshot_id, week_number,
                  row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, week_number) AS r
           FROM ledger WHERE week_number IS NOT NULL GROUP BY snapshot_id, week_number),
kpi_yr AS (SELECT snapshot_id, year(order_date) AS y,
                  row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, year(order_date)) AS r
           FROM ledger WHERE order_date IS NOT NULL GROUP BY snapshot_id, year(order_date)),
kpis AS (
  SELECT g.snapshot_id, CAST(coalesce(wk.week_number, 0) AS INTEGER) AS week_number,
         CAST(coalesce(yr.y, year({_AS_OF})) AS INTEGER) AS year, rs.label, g.total_orders,
         CAST(round(sales, 2) AS DECIMAL(18,2)) AS total_sales,
         CAST(round(collected, 2) AS DECIMAL(18,2)) AS total_collected,
         CAST(round(sales - collected, 2) AS DECIMAL(18,2)) AS total_uncollected,
         CAST(round(profit, 2) AS DECIMAL(18,2)) AS net_profit,
         CAST(CASE WHEN sales > 0 THEN round(collected * 100 / sales, 1) ELSE 0 END AS DECIMAL(5,1)) AS collection_rate,
         paid_count, unpaid_count, CAST(0 AS BIGINT) AS partial_count
  FROM kpi_g g
  LEFT JOIN kpi_wk wk ON wk.snapshot_id = g.snapshot_id AND wk.r = 1
  LEFT JOIN kpi_yr yr ON yr.snapshot_id = g.snapshot_id AND yr.r = 1
  LEFT JOIN run_snapshots rs ON rs.snapshot_id = g.snapshot_id)"""

SAVE_REPORT_KPIS_SQL = with_ledger("SELECT * FROM kpis", _KPI_ROWS)

SNAPSHOT_HISTORY_SQL = with_ledger(
    """SELECT r.snapshot_id, r.label, r.week_number, r.year, r.created_at,
       coalesce(k.total_orders, 0) AS total_orders,
       coalesce(k.total_sales, CAST(0 AS DECIMAL(18,2))) AS total_sales,
       coalesce(k.total_collected, CAST(0 AS DECIMAL(18,2))) AS total_collected,
       coalesce(k.net_profit, CAST(0 AS DECIMAL(18,2))) AS net_profit,
       coalesce(k.collection_rate, CAST(0 AS DECIMAL(5,1))) AS collection_rate,
       CAST(row_number() OVER (ORDER BY r.snapshot_id DESC) AS INTEGER) AS position
FROM run_snapshots r LEFT JOIN kpis k ON k.snapshot_id = r.snapshot_id""",
    _KPI_ROWS,
)

UPSERT_COSTS_SQL = r"""
WITH c AS (
  SELECT seq, cost, updated_at, mode,
         nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') AS name,
         coalesce(nullif(regexp_replace(sku, '^\s+|\s+$', '', 'g'), ''),
                  CASE WHEN nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
                       THEN 'AUTO-' || upper(substr(md5(regexp_replace(product_name, '^\s+|\s+$', '', 'g')), 1, 8)) END)
           AS sku_key
  FROM cost_entries
),
k AS (SELECT * FROM c WHERE sku_key IS NOT NULL AND cost IS NOT NULL)
SELECT sku_key AS sku,
       coalesce(arg_max(name, seq) FILTER (WHERE mode = 'file' AND name IS NOT NULL),
                CASE WHEN arg_min(mode, seq) = 'edit' THEN arg_min({'n': name}, seq).n END) AS product_name,
       CAST(arg_max(cost, seq) AS DECIMAL(18,4)) AS cost, min(seq) AS first_seq,
       arg_max({'u': updated_at}, seq).u AS updated_at
FROM k GROUP BY sku_key"""

FILE_MANIFEST_SQL = """
SELECT file_id, file_name, CAST(round(CAST(size_bytes AS DECIMAL(20,4)) / 1024, 1) AS DECIMAL(12,1)) AS size_kb,
       date_trunc('minute', modified_at) AS modified_minute,
       CAST(row_number() OVER (ORDER BY modified_at DESC, file_name) AS INTEGER) AS position
FROM feed_files
WHERE NOT starts_with(file_name, '~$')
  AND lower(CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\\.([^.]*)$', 1) ELSE '' END)
      IN ('csv', 'txt', 'xlsx', 'xls')"""

TAG_ACCOUNT_SQL = r"""
WITH e AS (
  SELECT file_id,
         CASE WHEN coalesce(regexp_replace(upload_account, '^\s+|\s+$', '', 'g'), '') <> ''
              THEN CASE WHEN contains(file_name, '.')
                        THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) || '_[' || upload_account || ']'
                             || '.' || regexp_extract(file_name, '\.([^.]*)$', 1)
                        ELSE file_name || '_[' || upload_account || ']' END
              ELSE file_name END AS eff
  FROM feed_files
)
SELECT file_id,
       CASE WHEN contains(lower(eff), 'amwaj') OR contains(lower(eff), 'امواج') THEN 'أمواج'
            WHEN contains(lower(eff), 'ilasouq') OR contains(lower(eff), 'ilasoq') THEN 'ILASOUQ'
            WHEN regexp_matches(eff, '\[[^\]]*\]')
              THEN regexp_replace(regexp_extract(eff, '\[([^\]]*)\]', 1), '^\s+|\s+$', '', 'g')
            ELSE '' END AS account
FROM e"""

CLASSIFY_SETTLEMENT_FILES_SQL = r"""
WITH f AS (
  SELECT f.file_id, lower(f.file_name) AS n,
         coalesce((SELECT bool_or(regexp_replace(c, '^\s+|\s+$', '', 'g') = 'حالة الطلب')
                   FROM feed_rows r, unnest(r.cells) AS u(c) WHERE r.file_id = f.file_id AND r.row_no = 0), false) AS status_col
  FROM feed_files f
),
k AS (
  SELECT file_id,
         CASE WHEN contains(n, 'tabby') OR contains(n, 'تابي') THEN 'Tabby'
              WHEN contains(n, 'smsa') OR contains(n, 'سمسا') THEN 'SMSA'
              WHEN contains(n, 'ilasouq') OR contains(n, 'salla') OR contains(n, 'سله')
                THEN CASE WHEN status_col AND NOT contains(n, 'تحصيل') THEN 'skip' ELSE 'Ilasouq' END
              WHEN contains(n, 'noon') OR contains(n, 'نون') THEN 'Noon'
              WHEN (contains(n, 'trendyol') OR contains(n, 'ترنديول'))
                   AND (contains(n, 'statement') OR contains(n, 'كشف') OR contains(n, 'عمليات'))
                THEN CASE WHEN contains(n, 'sales') OR contains(n, 'مبيعات') THEN 'skip' ELSE 'Trendyol' END
              WHEN contains(n, 'amazon') OR contains(n, 'المعاملات') THEN 'Amazon'
              WHEN contains(n, 'tamara') OR contains(n, 'تمارا') THEN 'Tamara'
              WHEN contains(n, 'site') OR contains(n, 'web') OR contains(n, 'store') OR contains(n, 'موقع')
                   OR contains(n, 'متجر') THEN 'Website'
         END AS settlement_feed
  FROM f
)
SELECT file_id, settlement_feed FROM k WHERE settlement_feed IS NOT NULL AND settlement_feed <> 'skip'"""

REJECTED_SCANS_SQL = r"""
SELECT seq, scanned_at, action, notes FROM return_scans
WHERE regexp_replace(tracking_id, '^\s+|\s+$', '', 'g') = ''"""
