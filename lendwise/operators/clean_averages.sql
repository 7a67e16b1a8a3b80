-- uses: fraud_scores
-- Average daily clean sales over L(1), L(3), L(6) and L(12) per scored shop (run date 2015-10-20).
SELECT shop_id,
    coalesce(CAST(c0 AS DOUBLE) / 20, 0) / 1 AS avg1,
    (coalesce(CAST(c0 AS DOUBLE) / 20, 0) + coalesce(CAST(c1 AS DOUBLE) / 30, 0) + coalesce(CAST(c2 AS DOUBLE) / 31, 0)) / 3 AS avg3,
    (coalesce(CAST(c0 AS DOUBLE) / 20, 0) + coalesce(CAST(c1 AS DOUBLE) / 30, 0) + coalesce(CAST(c2 AS DOUBLE) / 31, 0)
      + coalesce(CAST(c3 AS DOUBLE) / 31, 0) + coalesce(CAST(c4 AS DOUBLE) / 30, 0) + coalesce(CAST(c5 AS DOUBLE) / 31, 0)) / 6 AS avg6,
    (coalesce(CAST(c0 AS DOUBLE) / 20, 0) + coalesce(CAST(c1 AS DOUBLE) / 30, 0) + coalesce(CAST(c2 AS DOUBLE) / 31, 0)
      + coalesce(CAST(c3 AS DOUBLE) / 31, 0) + coalesce(CAST(c4 AS DOUBLE) / 30, 0) + coalesce(CAST(c5 AS DOUBLE) / 31, 0)
      + coalesce(CAST(c6 AS DOUBLE) / 30, 0) + coalesce(CAST(c7 AS DOUBLE) / 31, 0) + coalesce(CAST(c8 AS DOUBLE) / 31, 0)
      + coalesce(CAST(c9 AS DOUBLE) / 31, 0) + coalesce(CAST(c10 AS DOUBLE) / 30, 0) + coalesce(CAST(c11 AS DOUBLE) / 31, 0)) / 12 AS avg12
FROM (
    SELECT shop_id,
        sum(CASE WHEN NOT is_faked AND month_lag = 0 THEN order_money END) AS c0,
        sum(CASE WHEN NOT is_faked AND month_lag = 1 THEN order_money END) AS c1,
        sum(CASE WHEN NOT is_faked AND month_lag = 2 THEN order_money END) AS c2,
        sum(CASE WHEN NOT is_faked AND month_lag = 3 THEN order_money END) AS c3,
        sum(CASE WHEN NOT is_faked AND month_lag = 4 THEN order_money END) AS c4,
        sum(CASE WHEN NOT is_faked AND month_lag = 5 THEN order_money END) AS c5,
        sum(CASE WHEN NOT is_faked AND month_lag = 6 THEN order_money END) AS c6,
        sum(CASE WHEN NOT is_faked AND month_lag = 7 THEN order_money END) AS c7,
        sum(CASE WHEN NOT is_faked AND month_lag = 8 THEN order_money END) AS c8,
        sum(CASE WHEN NOT is_faked AND month_lag = 9 THEN order_money END) AS c9,
        sum(CASE WHEN NOT is_faked AND month_lag = 10 THEN order_money END) AS c10,
        sum(CASE WHEN NOT is_faked AND month_lag = 11 THEN order_money END) AS c11
    FROM fraud_scores GROUP BY shop_id
) s
