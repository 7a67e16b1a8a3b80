-- uses: typed_orders
-- Consecutive business months with orders counted back from October 2015 (run date 2015-10-20).
WITH dated AS (SELECT * FROM typed_orders WHERE order_date <= DATE '2015-10-20'),
lags AS (
    SELECT DISTINCT shop_id, 22173 - (year(order_date) * 11 + CASE WHEN month(order_date) = 1 THEN 0 ELSE month(order_date) - 2 END) AS lag
    FROM dated WHERE month(order_date) <> 2
),
runs AS (
    SELECT shop_id, count(*) FILTER (WHERE lag = rn - 1) AS d
    FROM (SELECT shop_id, lag, row_number() OVER (PARTITION BY shop_id ORDER BY lag) AS rn FROM lags WHERE lag >= 0) r
    GROUP BY shop_id
)
SELECT s.shop_id, CAST(coalesce(runs.d, 0) AS BIGINT) AS shop_duration
FROM (SELECT DISTINCT shop_id FROM dated) s LEFT JOIN runs ON s.shop_id = runs.shop_id
