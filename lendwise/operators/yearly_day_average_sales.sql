-- uses: dated_orders
-- Average daily gross sales over the twelve business months to 2015-10-20.
SELECT shop_id,
    (coalesce(CAST(g0 AS DOUBLE) / 20, 0) + coalesce(CAST(g1 AS DOUBLE) / 30, 0) + coalesce(CAST(g2 AS DOUBLE) / 31, 0)
      + coalesce(CAST(g3 AS DOUBLE) / 31, 0) + coalesce(CAST(g4 AS DOUBLE) / 30, 0) + coalesce(CAST(g5 AS DOUBLE) / 31, 0)
      + coalesce(CAST(g6 AS DOUBLE) / 30, 0) + coalesce(CAST(g7 AS DOUBLE) / 31, 0) + coalesce(CAST(g8 AS DOUBLE) / 31, 0)
      + coalesce(CAST(g9 AS DOUBLE) / 31, 0) + coalesce(CAST(g10 AS DOUBLE) / 30, 0) + coalesce(CAST(g11 AS DOUBLE) / 31, 0)) / 12
      AS last_12_months_avg_sales
FROM (
    SELECT shop_id,
        sum(CASE WHEN month_lag = 0 THEN order_money END) AS g0, sum(CASE WHEN month_lag = 1 THEN order_money END) AS g1,
        sum(CASE WHEN month_lag = 2 THEN order_money END) AS g2, sum(CASE WHEN month_lag = 3 THEN order_money END) AS g3,
        sum(CASE WHEN month_lag = 4 THEN order_money END) AS g4, sum(CASE WHEN month_lag = 5 THEN order_money END) AS g5,
        sum(CASE WHEN month_lag = 6 THEN order_money END) AS g6, sum(CASE WHEN month_lag = 7 THEN order_money END) AS g7,
        sum(CASE WHEN month_lag = 8 THEN order_money END) AS g8, sum(CASE WHEN month_lag = 9 THEN order_money END) AS g9,
        sum(CASE WHEN month_lag = 10 THEN order_money END) AS g10, sum(CASE WHEN month_lag = 11 THEN order_money END) AS g11
    FROM dated_orders WHERE month_lag IS NOT NULL GROUP BY shop_id
) g
