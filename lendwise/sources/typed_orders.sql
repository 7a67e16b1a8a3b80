-- uses: order_checked
-- Typed orders: rows that parse, repeats kept.
SELECT order_date, order_id, shop_id, shop_name, custom_id, custom_name, city_id, order_money, refund_status,
       place_order_time, custom_mobile, delivery_address, lng_lat
FROM order_checked WHERE reason IS NULL
