-- Raw order ids on more than one row, with copies, versions and whether amended.
SELECT order_id, sum(n) AS copies, count(*) AS versions, count(*) > 1 AS amended
FROM (SELECT order_date, order_id, shop_id, shop_name, custom_id, custom_name, city_id, order_money, refund_status,
             place_order_time, custom_mobile, delivery_address, lng_lat, count(*) AS n
      FROM food_orders GROUP BY ALL) v
GROUP BY order_id HAVING sum(n) > 1
