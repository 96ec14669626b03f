"""DuckDB reference query for the job in :mod:`rowgate.jobs.orders`."""

ORDER_VALIDATION_RESULTS = """
WITH judged AS (
    SELECT o_orderkey, count(l_orderkey) AS line_count,
        count(l_orderkey) FILTER (l_quantity IS NULL) AS without_quantity,
        count(l_orderkey) FILTER (l_quantity > 45 OR isnan(l_quantity)) AS too_large,
        count(l_orderkey) FILTER (l_shipdate >= o_orderdate) AS in_order,
        concat_ws(',',
            CASE
                WHEN c_custkey IS NULL THEN 'customer:missing'
                WHEN c_acctbal IS NULL THEN 'customer.c_acctbal:missing'
                WHEN c_acctbal <= 0 OR isnan(c_acctbal) THEN 'customer.c_acctbal:gt'
            END,
            CASE WHEN too_large > 0 THEN 'lines.*.l_quantity:le' END,
            CASE WHEN without_quantity > 0 THEN 'lines.*.l_quantity:missing' END,
            CASE WHEN line_count < 2 THEN 'lines:min_items' END) AS field_errors
    FROM orders
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, c_custkey, c_acctbal
)
SELECT o_orderkey, line_count, without_quantity + too_large AS bad_lines,
    CASE WHEN field_errors = '' AND in_order < line_count THEN '$:rule' ELSE field_errors END
        AS errors,
    errors = '' AS is_valid
FROM judged
"""
