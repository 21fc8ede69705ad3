"""Reference SQL (DuckDB dialect) stating what the ledger jobs return.

Each constant is a complete query over the canonical tables registered as
views under their own names. The tests run it next to the Spark job and
compare the rows. The payout rule is written as the sequential walk it
describes (a recursive query), independent of the Spark formulation.
"""

# First row by seq per snapshot and order id.
KEPT_ORDERS_CTE = """
kept_orders AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, order_id ORDER BY seq) AS rn_ FROM shop_orders
  ) WHERE rn_ = 1
)"""

# Payout rows walked in seq order per snapshot, order and return flag,
# carrying the list of kept rows.
KEPT_COLLECTIONS_CTE = """
pay_seq AS (
  SELECT seq, snapshot_id, order_id, is_return, collected_amount, collection_date,
         row_number() OVER (PARTITION BY snapshot_id, order_id, is_return ORDER BY seq) AS rn
  FROM payouts
),
pay_walk(snapshot_id, order_id, is_return, rn, kept) AS (
  SELECT snapshot_id, order_id, is_return, rn,
         [{'seq': seq, 'net': collected_amount, 'd': collection_date}]
  FROM pay_seq WHERE rn = 1
  UNION ALL
  SELECT p.snapshot_id, p.order_id, p.is_return, p.rn,
         CASE WHEN p.collected_amount IS NOT NULL AND len(list_filter(w.kept,
                     lambda k: abs(k.net - p.collected_amount) < 0.001
                          AND (k.d IS NULL OR k.d = p.collection_date))) > 0
              THEN w.kept
              ELSE list_append(w.kept, {'seq': p.seq, 'net': p.collected_amount, 'd': p.collection_date})
         END
  FROM pay_walk w JOIN pay_seq p
    ON p.snapshot_id = w.snapshot_id AND p.order_id = w.order_id
   AND p.is_return = w.is_return AND p.rn = w.rn + 1
),
pay_kept_seq AS (
  SELECT unnest(kept).seq AS seq FROM (
    SELECT kept, row_number() OVER (PARTITION BY snapshot_id, order_id, is_return ORDER BY rn DESC) AS last_
    FROM pay_walk
  ) WHERE last_ = 1
),
kept_collections AS (
  SELECT * FROM payouts WHERE seq IN (SELECT seq FROM pay_kept_seq)
)"""

# Registered scan ids: adds after the id's last remove; the first registers it.
REGISTERED_SCANS_CTE = r"""
scan_trim AS (
  SELECT seq, regexp_replace(tracking_id, '^\s+|\s+$', '', 'g') AS tid, scanned_at, action,
         regexp_replace(notes, '^\s+|\s+$', '', 'g') AS notes
  FROM return_scans
),
scan_last_remove AS (
  SELECT tid, max(seq) AS last_remove FROM scan_trim WHERE tid <> '' AND action = 'remove' GROUP BY tid
),
registered AS (
  SELECT s.tid AS tracking_id, min(s.seq) AS first_seq,
         arg_min(s.scanned_at, s.seq) AS first_scanned_at,
         arg_min({'n': s.notes}, s.seq).n AS notes,
         count(*) - 1 AS repeat_count
  FROM scan_trim s LEFT JOIN scan_last_remove r USING (tid)
  WHERE s.tid <> '' AND s.action = 'add' AND (r.last_remove IS NULL OR s.seq > r.last_remove)
  GROUP BY s.tid
)"""

COLLECTION_ROLLUP_CTE = """
rollup AS (
  SELECT snapshot_id, order_id,
         CAST(coalesce(sum(original_amount) FILTER (WHERE NOT is_return), 0) AS DECIMAL(18,4)) AS original_collected,
         CAST(coalesce(sum(collection_fee) FILTER (WHERE NOT is_return), 0) AS DECIMAL(18,4)) AS total_collection_fee,
         CAST(coalesce(sum(collected_amount) FILTER (WHERE NOT is_return), 0) AS DECIMAL(18,4)) AS collected_amount,
         CAST(coalesce(sum(abs(collected_amount)) FILTER (WHERE is_return), 0) AS DECIMAL(18,4)) AS returned_amount,
         count(*) FILTER (WHERE NOT is_return) AS transaction_count,
         count(*) FILTER (WHERE is_return) AS return_count,
         max(collection_date) AS last_collection_date,
         max(account_name) AS max_account
  FROM kept_collections GROUP BY snapshot_id, order_id
)"""

RECEIPT_HITS_CTE = """
receipt_hits AS (
  SELECT o.snapshot_id, o.order_id,
         max(CASE WHEN r1.tracking_id IS NOT NULL THEN 1 ELSE 0 END) AS by_id,
         max(CASE WHEN r2.tracking_id IS NOT NULL THEN 1 ELSE 0 END) AS by_tracking
  FROM kept_orders o
  LEFT JOIN registered r1 ON r1.tracking_id = o.order_id
  LEFT JOIN registered r2 ON r2.tracking_id = o.tracking_number
  GROUP BY o.snapshot_id, o.order_id
)"""

LEDGER_CTE = """
ledger_base AS (
  SELECT o.snapshot_id, o.order_id, o.platform, o.account_name, o.order_date, o.week_number,
         o.price AS expected_amount,
         coalesce(r.original_collected, 0) AS original_collected,
         coalesce(r.total_collection_fee, 0) AS total_collection_fee,
         coalesce(r.collected_amount, 0) AS collected_amount,
         coalesce(r.returned_amount, 0) AS returned_amount,
         o.cost, o.shipping, o.commission, o.tax,
         CASE WHEN h.by_id = 1 OR h.by_tracking = 1 THEN 1 ELSE 0 END AS physical_receipt_flag,
         o.items_summary, o.payment_method, o.salla_status, r.last_collection_date,
         coalesce(r.transaction_count, 0) AS transaction_count,
         coalesce(r.return_count, 0) AS return_count,
         o.tracking_number
  FROM kept_orders o
  LEFT JOIN rollup r ON r.snapshot_id = o.snapshot_id AND r.order_id = o.order_id
  LEFT JOIN receipt_hits h ON h.snapshot_id = o.snapshot_id AND h.order_id = o.order_id
),
ledger AS (
  SELECT snapshot_id, order_id, platform, account_name, order_date, week_number,
         CAST(expected_amount AS DECIMAL(18,4)) AS expected_amount,
         CAST(original_collected AS DECIMAL(18,4)) AS original_collected,
         CAST(total_collection_fee AS DECIMAL(18,4)) AS total_collection_fee,
         CAST(collected_amount AS DECIMAL(18,4)) AS collected_amount,
         CAST(returned_amount AS DECIMAL(18,4)) AS returned_amount,
         CAST(original_collected - collected_amount AS DECIMAL(18,4)) AS difference,
         cost, shipping, commission, tax,
         CAST(collected_amount - (cost + shipping + commission + tax + total_collection_fee) - returned_amount
              AS DECIMAL(18,4)) AS net_profit,
         CASE WHEN return_count > 0 AND transaction_count = 0 THEN 'returned'
              WHEN collected_amount = 0 THEN 'unpaid'
              WHEN collected_amount > expected_amount + 0.1 THEN 'overpaid'
              ELSE 'paid' END AS status,
         CAST(physical_receipt_flag AS INTEGER) AS physical_receipt_flag,
         items_summary, payment_method, salla_status, last_collection_date,
         transaction_count, return_count, tracking_number
  FROM ledger_base
)"""

LEDGER_CTES = ",".join(
    [KEPT_ORDERS_CTE, KEPT_COLLECTIONS_CTE, REGISTERED_SCANS_CTE, COLLECTION_ROLLUP_CTE, RECEIPT_HITS_CTE, LEDGER_CTE]
)

LEDGER_SELECT = """
SELECT snapshot_id, order_id, platform, account_name, order_date, week_number, expected_amount,
       original_collected, total_collection_fee, collected_amount, returned_amount, difference,
       cost, shipping, commission, tax, net_profit, status, physical_receipt_flag, items_summary,
       payment_method, salla_status, last_collection_date, transaction_count, return_count
FROM ledger"""


def with_ledger(select: str, extra_ctes: str = "") -> str:
    """A full query: the ledger CTEs, any further CTEs, then ``select``."""
    extra = ("," + extra_ctes) if extra_ctes else ""
    return "WITH RECURSIVE " + LEDGER_CTES + extra + "\n" + select


DEDUP_ORDERS_SQL = "WITH " + KEPT_ORDERS_CTE + "\nSELECT * FROM kept_orders"

DEDUP_COLLECTIONS_SQL = "WITH RECURSIVE " + KEPT_COLLECTIONS_CTE + "\nSELECT * FROM kept_collections"

REGISTER_RETURNS_SQL = (
    "WITH " + REGISTERED_SCANS_CTE + "\nSELECT tracking_id, first_seq, first_scanned_at, notes, repeat_count FROM registered"
)

COLLECTION_ROLLUP_SQL = "WITH RECURSIVE " + KEPT_COLLECTIONS_CTE + "," + COLLECTION_ROLLUP_CTE + "\nSELECT * FROM rollup"

RECONCILE_LEDGER_SQL = with_ledger(LEDGER_SELECT)

FLAG_PHYSICAL_RECEIPT_SQL = (
    "WITH " + ",".join([KEPT_ORDERS_CTE, REGISTERED_SCANS_CTE, RECEIPT_HITS_CTE]) + """
SELECT snapshot_id, order_id,
       CASE WHEN by_id = 1 OR by_tracking = 1 THEN 1 ELSE 0 END AS physical_receipt_flag,
       CASE WHEN by_id = 1 AND by_tracking = 1 THEN 'both' WHEN by_id = 1 THEN 'order_id'
            WHEN by_tracking = 1 THEN 'tracking_number' ELSE 'none' END AS matched_by
FROM receipt_hits"""
)

ORDER_PROFIT_SQL = with_ledger(
    """SELECT snapshot_id, order_id, net_profit,
       CAST(collected_amount - (cost + shipping + commission + tax) - returned_amount AS DECIMAL(18,4))
         AS net_profit_fee_once,
       difference
FROM ledger"""
)

ORDER_STATUS_SQL = with_ledger("SELECT snapshot_id, order_id, status FROM ledger")

FLAG_CANCELLED_SQL = with_ledger(
    """SELECT snapshot_id, order_id,
       (return_count > 0 OR lower(coalesce(salla_status, '')) LIKE '%ملغي%'
        OR lower(coalesce(salla_status, '')) LIKE '%مسترجع%'
        OR lower(coalesce(salla_status, '')) LIKE '%canceled%'
        OR lower(coalesce(salla_status, '')) LIKE '%cancelled%') AS cancelled
FROM ledger"""
)

COLLECTION_COMPLETENESS_SQL = with_ledger(
    """SELECT snapshot_id, order_id,
       CASE WHEN return_count > 0 AND transaction_count = 0 THEN 'returned'
            WHEN collected_amount <= 0 THEN 'uncollected'
            WHEN collected_amount < expected_amount - 0.1 THEN 'partial'
            ELSE 'full' END AS completeness
FROM ledger"""
)

PENDING_ORDERS_SQL = with_ledger(
    """SELECT snapshot_id, order_id, status, platform, account_name, expected_amount, collected_amount
FROM ledger WHERE status <> 'paid'"""
)

RETURNED_ORDERS_SQL = with_ledger(
    """SELECT snapshot_id, order_id, returned_amount, return_count, status, physical_receipt_flag
FROM ledger WHERE returned_amount > 0"""
)

OVERDUE_ORDERS_SQL = with_ledger(
    """SELECT snapshot_id, order_id, platform, order_date, expected_amount AS price,
       CAST(date_diff('day', order_date, (SELECT CAST(max(created_at) AS DATE) FROM run_snapshots)) AS INTEGER)
         AS days_since_order,
       status
FROM ledger
WHERE status = 'unpaid' AND order_date IS NOT NULL
  AND date_diff('day', order_date, (SELECT CAST(max(created_at) AS DATE) FROM run_snapshots)) >= 30"""
)

RETURNS_MISMATCH_LIST_SQL = with_ledger(
    """SELECT snapshot_id, order_id,
       CASE WHEN status = 'returned' THEN 'returned_not_received' ELSE 'received_not_returned' END AS mismatch,
       platform, account_name, tracking_number, returned_amount, status
FROM ledger
WHERE (status = 'returned' AND physical_receipt_flag = 0) OR (status <> 'returned' AND physical_receipt_flag = 1)"""
)

ORPHAN_COLLECTIONS_SQL = (
    "WITH RECURSIVE "
    + ",".join([KEPT_ORDERS_CTE, KEPT_COLLECTIONS_CTE])
    + """,
orphans AS (
  SELECT c.* FROM kept_collections c
  WHERE NOT EXISTS (SELECT 1 FROM kept_orders o WHERE o.snapshot_id = c.snapshot_id AND o.order_id = c.order_id)
)
SELECT seq, snapshot_id, order_id, platform, collected_amount,
       (SELECT count(DISTINCT o2.order_id) FROM orphans o2 WHERE o2.snapshot_id = orphans.snapshot_id) AS orphan_ids
FROM orphans"""
)

LATE_PAYOUT_MATCHES_SQL = (
    "WITH RECURSIVE "
    + ",".join([KEPT_ORDERS_CTE, KEPT_COLLECTIONS_CTE])
    + """,
orphans AS (
  SELECT c.* FROM kept_collections c
  WHERE NOT EXISTS (SELECT 1 FROM kept_orders o WHERE o.snapshot_id = c.snapshot_id AND o.order_id = c.order_id)
),
cand AS (
  SELECT p.seq, p.snapshot_id, p.order_id, o.snapshot_id AS osnap, o.platform AS oplat
  FROM orphans p LEFT JOIN kept_orders o ON o.order_id = p.order_id AND o.snapshot_id <> p.snapshot_id
),
best AS (
  SELECT seq, snapshot_id, order_id,
         arg_max({'s': osnap, 'p': oplat}, osnap) FILTER (WHERE osnap < snapshot_id) AS before_,
         arg_min({'s': osnap, 'p': oplat}, osnap) FILTER (WHERE osnap > snapshot_id) AS after_
  FROM cand GROUP BY seq, snapshot_id, order_id
)
SELECT seq, snapshot_id, order_id,
       coalesce(before_.s, after_.s) AS matched_snapshot_id,
       snapshot_id - coalesce(before_.s, after_.s) AS lag_runs,
       coalesce(before_.p, after_.p) AS order_platform
FROM best"""
)
