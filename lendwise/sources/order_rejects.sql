-- uses: order_checked
-- Rows that do not parse, raw, with the first failing column.
SELECT raw_order_date AS order_date, raw_order_id AS order_id, raw_shop_id AS shop_id, raw_shop_name AS shop_name,
       raw_custom_id AS custom_id, raw_custom_name AS custom_name, raw_city_id AS city_id, raw_order_money AS order_money,
       raw_refund_status AS refund_status, raw_place_order_time AS place_order_time, raw_custom_mobile AS custom_mobile,
       raw_delivery_address AS delivery_address, raw_lng_lat AS lng_lat, reason
FROM order_checked WHERE reason IS NOT NULL
