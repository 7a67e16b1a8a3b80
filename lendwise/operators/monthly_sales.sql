-- uses: typed_orders
-- Gross turnover per shop and calendar month up to 2015-10-20.
SELECT shop_id, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(order_money) AS DECIMAL(28,2)) AS gross_sales,
       count(*) AS orders
FROM typed_orders WHERE order_date <= DATE '2015-10-20' GROUP BY 1, 2
