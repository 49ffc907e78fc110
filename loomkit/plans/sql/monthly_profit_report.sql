-- Monthly orders, revenue, cost and profit, straight from the sales.
WITH s AS (SELECT l_orderkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
                  l_extendedprice * (1 - l_discount) AS revenue, l_quantity * p_retailprice / 2 AS cost,
                  coalesce(isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_quantity)
                           AND isfinite(p_retailprice), false) AS priced
           FROM lineitem LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN orders ON l_orderkey = o_orderkey),
     m AS (SELECT month, count(DISTINCT l_orderkey) FILTER (priced) AS orders,
                  coalesce(sum(revenue) FILTER (priced), 0) AS revenue, coalesce(sum(cost) FILTER (priced), 0) AS cost,
                  count(*) FILTER (NOT priced) AS unpriced_sales
           FROM s GROUP BY month)
SELECT month, orders, revenue, cost, revenue - cost AS profit,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin, unpriced_sales
FROM m
