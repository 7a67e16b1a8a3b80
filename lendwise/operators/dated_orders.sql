-- uses: typed_orders calendar_20151020
-- Typed orders dated up to 2015-10-20 with the month lag of their business month (NULL outside twelve).
SELECT t.*, c.month_lag, CAST(t.order_money * 100 AS BIGINT) AS cents
FROM typed_orders t LEFT JOIN calendar_20151020 c ON date_trunc('month', t.order_date) = c.month
WHERE t.order_date <= DATE '2015-10-20'
