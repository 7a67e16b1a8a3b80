-- uses: fraud_scores
-- Per shop: orders flagged by each rule, faked orders and faked amount (2015-10-20).
SELECT shop_id, count(*) AS orders,
    count(*) FILTER (WHERE flag_1) AS flag_1, count(*) FILTER (WHERE flag_2) AS flag_2, count(*) FILTER (WHERE flag_3) AS flag_3,
    count(*) FILTER (WHERE flag_4) AS flag_4, count(*) FILTER (WHERE flag_5) AS flag_5, count(*) FILTER (WHERE is_faked) AS faked,
    CAST(coalesce(sum(CASE WHEN is_faked THEN order_money END), 0) AS DECIMAL(28,2)) AS faked_amount
FROM fraud_scores GROUP BY shop_id
