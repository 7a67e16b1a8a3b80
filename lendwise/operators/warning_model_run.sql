-- uses: clean_averages canonical_shop_name
-- Warning report for 2015-10-20.
SELECT a.shop_id, n.shop_name, a.avg3 / a.avg6 AS sale_rate_in_three_months, a.avg1 / a.avg6 AS sale_rate_in_one_months,
       a.avg3 / a.avg6 < 0.7 OR a.avg1 / a.avg6 < 0.7 AS is_warning
FROM clean_averages a LEFT JOIN canonical_shop_name n ON a.shop_id = n.shop_id
WHERE a.avg6 > 0
