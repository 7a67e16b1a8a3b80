-- uses: dated_orders
-- Most frequent name per shop over six business months to 2015-10-20; ties to the greatest name.
SELECT shop_id, shop_name FROM (
    SELECT shop_id, shop_name, row_number() OVER (PARTITION BY shop_id ORDER BY n DESC, shop_name DESC) AS rn
    FROM (SELECT shop_id, shop_name, count(*) AS n FROM dated_orders WHERE month_lag < 6 GROUP BY shop_id, shop_name) g
) r WHERE rn = 1
