-- uses: dated_orders located_shops
-- Scored orders of 2015-10-20 with the five indicators, flags and verdict (documented rules).
SELECT *,
    coalesce(fqz1 > 2.5, false) OR coalesce(fqz2 > 3, false) OR fqz3 > 2 OR coalesce(fqz4 < 0.1 OR fqz4 > 5, false)
      OR coalesce(CASE WHEN order_hour IN (10, 11, 12, 16, 17, 18, 19) THEN fqz5 >= 2.45 ELSE fqz5 >= 2.55 END, false) AS is_faked,
    coalesce(fqz1 > 2.5, false) AS flag_1, coalesce(fqz2 > 3, false) AS flag_2, fqz3 > 2 AS flag_3,
    coalesce(fqz4 < 0.1 OR fqz4 > 5, false) AS flag_4,
    coalesce(CASE WHEN order_hour IN (10, 11, 12, 16, 17, 18, 19) THEN fqz5 >= 2.45 ELSE fqz5 >= 2.55 END, false) AS flag_5
FROM (
    SELECT order_id, order_date, shop_id, shop_name, custom_id, city_id, place_order_time, order_money, month_lag,
        hour(place_order_time) AS order_hour,
        CASE WHEN c1 <> 0 THEN CAST(cents * n1 AS DOUBLE) / CAST(c1 AS DOUBLE) END AS fqz1,
        CASE WHEN c2 <> 0 THEN CAST(cents * n2 AS DOUBLE) / CAST(c2 AS DOUBLE) END AS fqz2,
        n3 AS fqz3,
        2 * 6371.004 * asin(least(sqrt(
            pow(sin(radians(shop_lat - olat) / 2), 2)
            + cos(radians(olat)) * cos(radians(shop_lat)) * pow(sin(radians(shop_lng - olng) / 2), 2)), 1)) AS fqz4,
        CASE WHEN c5 <> 0 THEN CAST(cents * n5 AS DOUBLE) / CAST(c5 AS DOUBLE) END AS fqz5
    FROM (
        SELECT d.*, l.shop_lng, l.shop_lat,
            CAST(split_part(regexp_replace(d.lng_lat, '[\["\] ]', '', 'g'), ',', 1) AS DOUBLE) AS olat,
            CAST(split_part(regexp_replace(d.lng_lat, '[\["\] ]', '', 'g'), ',', 2) AS DOUBLE) AS olng,
            count(*) OVER (PARTITION BY d.shop_id) AS n1, sum(cents) OVER (PARTITION BY d.shop_id) AS c1,
            count(*) OVER (PARTITION BY d.shop_id, date_trunc('quarter', d.order_date), dayofweek(d.order_date)) AS n2,
            sum(cents) OVER (PARTITION BY d.shop_id, date_trunc('quarter', d.order_date), dayofweek(d.order_date)) AS c2,
            count(*) OVER (PARTITION BY d.shop_id, d.order_date, d.custom_id) AS n3,
            count(*) OVER (PARTITION BY d.shop_id, d.order_date) AS n5, sum(cents) OVER (PARTITION BY d.shop_id, d.order_date) AS c5
        FROM dated_orders d JOIN located_shops l ON d.shop_id = l.shop_id
        WHERE d.month_lag IS NOT NULL
    ) x
) y
