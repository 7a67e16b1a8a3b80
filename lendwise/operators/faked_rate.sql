-- uses: fraud_scores canonical_shop_name
-- Share of each shop's six-month turnover from faked orders.
SELECT s.shop_id, n.shop_name, s.faked AS last_six_months_faked_sales, s.total AS last_six_months_total_sales,
       CAST(CAST(s.faked * 100 AS BIGINT) AS DOUBLE) / CAST(CAST(s.total * 100 AS BIGINT) AS DOUBLE) AS faked_rate
FROM (
    SELECT shop_id, CAST(sum(CASE WHEN is_faked THEN order_money ELSE 0 END) AS DECIMAL(28,2)) AS faked,
           CAST(sum(order_money) AS DECIMAL(28,2)) AS total
    FROM fraud_scores WHERE month_lag < 6 GROUP BY shop_id
) s LEFT JOIN canonical_shop_name n ON s.shop_id = n.shop_id
WHERE s.total > 0
