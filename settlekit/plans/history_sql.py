"""Reference SQL of the jobs over the whole history, for comparison in tests."""

from __future__ import annotations

from settlekit.plans.ledger_sql import KEPT_COLLECTIONS_CTE, KEPT_ORDERS_CTE

# Each order id once: its earliest kept row, with the store status of the latest one.
FIRST_ORDERS_CTE = """
first_orders AS (
  SELECT o.*, regexp_matches(lower(coalesce(l.salla_status, '')), 'ملغي|مسترجع|canceled|cancelled') AS store_cancelled
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS n FROM kept_orders) o
  JOIN (SELECT order_id, salla_status, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) AS n FROM kept_orders) l
    ON l.order_id IS NOT DISTINCT FROM o.order_id AND l.n = 1
  WHERE o.n = 1
)"""

_HISTORY = "WITH RECURSIVE " + ",".join([KEPT_ORDERS_CTE, KEPT_COLLECTIONS_CTE, FIRST_ORDERS_CTE])

CASH_FORECAST_SQL = _HISTORY + """,
paid AS (
  SELECT o.order_id, o.platform, o.order_date, o.price, o.store_cancelled,
         coalesce(sum(c.collected_amount) FILTER (NOT c.is_return), 0) AS net,
         count(*) FILTER (NOT c.is_return) AS pays, count(*) FILTER (c.is_return) AS returns,
         min(c.collection_date) FILTER (NOT c.is_return AND c.collected_amount <> 0) AS first_paid
  FROM first_orders o LEFT JOIN kept_collections c ON c.order_id = o.order_id
  GROUP BY ALL
),
state AS (SELECT *, returns > 0 AND pays = 0 AS returned, date_diff('day', order_date, first_paid) AS delay FROM paid),
ranked AS (
  SELECT platform, delay, cume_dist() OVER (PARTITION BY platform ORDER BY delay) AS share
  FROM state WHERE NOT returned AND net <> 0 AND delay IS NOT NULL
),
typical AS (SELECT platform, min(delay) AS typical_days FROM ranked WHERE share >= 0.5 GROUP BY platform)
SELECT s.platform, CAST(date_trunc('week', s.order_date + CAST(t.typical_days AS INT)) AS DATE) AS due_week,
       CAST(t.typical_days AS INT) AS typical_days, count(*) AS orders, CAST(sum(s.price) AS DECIMAL(18,4)) AS amount
FROM state s LEFT JOIN typical t ON t.platform IS NOT DISTINCT FROM s.platform
WHERE NOT s.returned AND s.net = 0 AND NOT s.store_cancelled
GROUP BY ALL"""

# Every order is looked at after every run, which the job itself avoids.
RECEIVABLES_BY_RUN_SQL = _HISTORY + """,
runs AS (
  SELECT snapshot_id AS run, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS earlier
  FROM (SELECT snapshot_id FROM shop_orders UNION SELECT snapshot_id FROM payouts) WHERE snapshot_id IS NOT NULL
),
after_run AS (
  SELECT r.run, r.earlier, o.order_id, o.platform, o.price, o.snapshot_id AS entered,
         coalesce(sum(c.collected_amount) FILTER (NOT c.is_return), 0) = 0
           AND NOT (count(*) FILTER (c.is_return) > 0 AND count(*) FILTER (NOT c.is_return) = 0) AS is_open
  FROM runs r JOIN first_orders o ON o.snapshot_id <= r.run AND NOT o.store_cancelled
  LEFT JOIN kept_collections c ON c.order_id = o.order_id AND c.snapshot_id <= r.run
  GROUP BY ALL
),
moved AS (
  SELECT *, coalesce(lag(is_open) OVER (PARTITION BY order_id ORDER BY run), false) AS was_open FROM after_run
)
SELECT run AS snapshot_id, platform,
       CAST(coalesce(sum(price) FILTER (was_open), 0) AS DECIMAL(18,4)) AS opening,
       CAST(coalesce(sum(price) FILTER (entered = run), 0) AS DECIMAL(18,4)) AS new_orders,
       CAST(coalesce(sum(price) FILTER (entered < run AND NOT was_open AND is_open), 0) AS DECIMAL(18,4)) AS reopened,
       CAST(coalesce(sum(price) FILTER ((was_open OR entered = run) AND NOT is_open), 0) AS DECIMAL(18,4)) AS settled,
       CAST(coalesce(sum(price) FILTER (is_open), 0) AS DECIMAL(18,4)) AS closing,
       count(*) FILTER (is_open) AS open_orders
FROM moved GROUP BY ALL"""
