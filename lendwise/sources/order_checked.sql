-- uses: order_parse
-- Parsed order rows with the first failing column in the order date, amount, time, point.
SELECT *,
    CASE WHEN order_date IS NULL THEN 'order_date'
         WHEN order_money IS NULL THEN 'order_money'
         WHEN place_order_time IS NULL THEN 'place_order_time'
         WHEN NOT point_ok THEN 'lng_lat' END AS reason
FROM order_parse
