-- uses: fraud_scores
-- Order verdicts of 2015-10-20.
SELECT order_id, order_date, shop_id, shop_name, custom_id, place_order_time, order_money, fqz1, fqz2, fqz3, fqz4, fqz5, is_faked
FROM fraud_scores
