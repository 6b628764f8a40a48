"""Stored SQL texts covering the query categories users run through the job.

Each text is stored in an SQL dataset like any upload and run unchanged by the
job; the same text also runs on DuckDB, which makes it its own reference.
"""

from __future__ import annotations

# Order count and exact revenue per customer nation (join and aggregate).
SQL_REVENUE_BY_NATION = """SELECT n_name, count(*) AS order_count,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name"""

# Urgent orders in a price band, with a nulled status and a size bucket.
SQL_FILTER_PROJECT = """SELECT o_orderkey, nullif(o_orderstatus, 'P') AS status,
       CASE WHEN o_totalprice > 200000 THEN 'large' ELSE 'small' END AS bucket
FROM orders
WHERE o_orderpriority LIKE '1-%' AND o_totalprice BETWEEN 1000 AND 400000"""

# Outer theta-join: orders worth more than a hundred times the balance.
SQL_OUTER_JOIN = """SELECT c_custkey, count(o_orderkey) AS large_orders
FROM customer LEFT JOIN orders ON o_custkey = c_custkey AND o_totalprice > 100 * c_acctbal
GROUP BY c_custkey"""

# Semi- and anti-join: customers with orders but none pending.
SQL_SEMI_ANTI = """SELECT c_custkey FROM customer
WHERE EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey)
  AND NOT EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey AND o_orderstatus = 'P')"""

# Rollup with subtotals and a grand total, which an empty table has too.
SQL_ROLLUP = """SELECT l_returnflag, l_linestatus, count(*) AS n, count(DISTINCT l_partkey) AS parts
FROM lineitem GROUP BY ROLLUP (l_returnflag, l_linestatus)
UNION ALL SELECT NULL, NULL, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM lineitem)"""

# Per-user sequence number, previous event type and three-event running maximum;
# events without a time come last, the same on every engine.
SQL_WINDOW = """SELECT event_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id) AS BIGINT) AS seq,
       lag(event_type) OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id) AS previous_type,
       max(value) OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS recent_max
FROM events"""

# The ten most expensive orders.
SQL_TOP_K = """SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10"""

# Set operations over a CTE.
SQL_SET_OPS = """WITH both_states AS (
  SELECT o_custkey AS k FROM orders WHERE o_orderstatus = 'F'
  INTERSECT SELECT o_custkey FROM orders WHERE o_orderstatus = 'O')
(SELECT k FROM both_states UNION SELECT c_custkey FROM customer WHERE c_acctbal < 0)
EXCEPT SELECT c_custkey FROM customer WHERE c_mktsegment = 'HOUSEHOLD'"""

# String, time, math, pattern and list functions per event.
SQL_SCALARS = """SELECT event_id, upper(substr(event_type, 1, 3)) AS code,
       CAST(extract(HOUR FROM ts) AS BIGINT) AS hour_of_day,
       CAST(floor(abs(value)) AS BIGINT) AS whole,
       TRY_CAST(NULLIF(regexp_extract(props, '([0-9]+)', 1), '') AS BIGINT) AS k,
       array_contains(split('click,view', ','), event_type) AS browsing
FROM events"""
