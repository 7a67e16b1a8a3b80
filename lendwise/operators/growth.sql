-- uses: dated_orders fraud_scores
-- Weighted growth per shop from daily net sales of the six newest business months to 2015-10-20.
WITH net AS (
    SELECT shop_id, month_lag, order_money AS net, true AS is_order FROM dated_orders WHERE month_lag < 6
    UNION ALL
    SELECT shop_id, month_lag, -order_money, false FROM fraud_scores WHERE is_faked AND month_lag < 6
), p AS (
    SELECT shop_id,
        coalesce(CAST(sum(CASE WHEN month_lag = 0 THEN net END) AS DOUBLE) / 20, 0) AS d0,
        coalesce(CAST(sum(CASE WHEN month_lag = 1 THEN net END) AS DOUBLE) / 30, 0) AS d1,
        coalesce(CAST(sum(CASE WHEN month_lag = 2 THEN net END) AS DOUBLE) / 31, 0) AS d2,
        coalesce(CAST(sum(CASE WHEN month_lag = 3 THEN net END) AS DOUBLE) / 31, 0) AS d3,
        coalesce(CAST(sum(CASE WHEN month_lag = 4 THEN net END) AS DOUBLE) / 30, 0) AS d4,
        coalesce(CAST(sum(CASE WHEN month_lag = 5 THEN net END) AS DOUBLE) / 31, 0) AS d5,
        coalesce(bool_or(month_lag = 1 AND is_order), false) AS h1, coalesce(bool_or(month_lag = 2 AND is_order), false) AS h2,
        coalesce(bool_or(month_lag = 3 AND is_order), false) AS h3, coalesce(bool_or(month_lag = 4 AND is_order), false) AS h4,
        coalesce(bool_or(month_lag = 5 AND is_order), false) AS h5
    FROM net GROUP BY shop_id
)
SELECT shop_id,
    0.3e0 * coalesce(CASE WHEN h1 AND d1 <> 0 THEN d0 / d1 END, 0) + 0.2e0 * coalesce(CASE WHEN h2 AND d2 <> 0 THEN d1 / d2 END, 0)
    + 0.2e0 * coalesce(CASE WHEN h3 AND d3 <> 0 THEN d2 / d3 END, 0) + 0.15e0 * coalesce(CASE WHEN h4 AND d4 <> 0 THEN d3 / d4 END, 0)
    + 0.15e0 * coalesce(CASE WHEN h5 AND d5 <> 0 THEN d4 / d5 END, 0) AS g
FROM p
