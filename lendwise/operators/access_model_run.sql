-- uses: faked_rate shop_duration clean_averages
-- Access decisions for 2015-10-20.
SELECT shop_id, shop_name, shop_duration, day_average_sales, sale_rate_in_three_months, sale_rate_in_one_months,
       faked_sales_rate,
       shop_duration >= 6 AND day_average_sales >= 1000 AND sale_rate_in_three_months >= 1
         AND sale_rate_in_one_months >= 1 AND faked_sales_rate <= 0.2 AS is_access
FROM (
    SELECT r.shop_id, r.shop_name, CAST(coalesce(d.shop_duration, 0) AS BIGINT) AS shop_duration,
        coalesce(a.avg6, 0) AS day_average_sales,
        CASE WHEN coalesce(a.avg6, 0) <> 0 THEN coalesce(a.avg3, 0) / a.avg6 ELSE 0 END AS sale_rate_in_three_months,
        CASE WHEN coalesce(a.avg6, 0) <> 0 THEN coalesce(a.avg1, 0) / a.avg6 ELSE 0 END AS sale_rate_in_one_months,
        coalesce(r.faked_rate, 0) AS faked_sales_rate
    FROM faked_rate r LEFT JOIN shop_duration d ON r.shop_id = d.shop_id LEFT JOIN clean_averages a ON r.shop_id = a.shop_id
) x
