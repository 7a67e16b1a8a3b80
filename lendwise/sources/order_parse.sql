-- Every exported order row: raw text, trimmed and typed fields, and the first failing column.
SELECT
    order_date AS raw_order_date, order_id AS raw_order_id, shop_id AS raw_shop_id, shop_name AS raw_shop_name,
    custom_id AS raw_custom_id, custom_name AS raw_custom_name, city_id AS raw_city_id, order_money AS raw_order_money,
    refund_status AS raw_refund_status, place_order_time AS raw_place_order_time, custom_mobile AS raw_custom_mobile,
    delivery_address AS raw_delivery_address, lng_lat AS raw_lng_lat,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}')
         THEN CAST(try_strptime(replace(t_date, '/', '-'), '%Y-%m-%d') AS DATE) END AS order_date,
    t_order_id AS order_id, t_shop_id AS shop_id, t_shop_name AS shop_name, t_custom_id AS custom_id,
    t_custom_name AS custom_name, t_city_id AS city_id,
    CASE WHEN regexp_full_match(t_money, '[0-9]{1,16}(\.[0-9]{1,2})?') THEN TRY_CAST(t_money AS DECIMAL(18,2)) END AS order_money,
    t_refund AS refund_status,
    CASE WHEN regexp_full_match(t_time, '[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN coalesce(try_strptime(replace(t_time, '/', '-'), '%Y-%m-%d %H:%M:%S'), try_strptime(replace(t_time, '/', '-'), '%Y-%m-%d %H:%M')) END
        AS place_order_time,
    t_mobile AS custom_mobile, t_address AS delivery_address, t_point AS lng_lat,
    regexp_full_match(coalesce(t_point, ''),
        '(\[ *-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)? *\]|"\[ *-?[0-9]+(\.[0-9]+)? *, *-?[0-9]+(\.[0-9]+)? *\]")') AS point_ok
FROM (
    SELECT *,
        regexp_replace(order_date, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_date,
        regexp_replace(order_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_order_id,
        regexp_replace(shop_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_shop_id,
        regexp_replace(shop_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_shop_name,
        regexp_replace(custom_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_custom_id,
        regexp_replace(custom_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_custom_name,
        regexp_replace(city_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_city_id,
        regexp_replace(order_money, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_money,
        regexp_replace(refund_status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_refund,
        regexp_replace(place_order_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_time,
        regexp_replace(custom_mobile, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_mobile,
        regexp_replace(delivery_address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_address,
        regexp_replace(lng_lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_point
    FROM food_orders
) raw
