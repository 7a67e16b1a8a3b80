-- uses: faked_rate yearly_day_average_sales growth access_model_run
-- Credit report for 2015-10-20.
WITH b AS (
    SELECT y.shop_id, coalesce(g.g, 0) AS g, coalesce(a.day_average_sales, 0) AS s, coalesce(a.is_access, false) AS is_access,
           y.last_12_months_avg_sales
    FROM yearly_day_average_sales y LEFT JOIN growth g ON y.shop_id = g.shop_id LEFT JOIN access_model_run a ON y.shop_id = a.shop_id
), beta AS (
    SELECT *,
        CASE WHEN g > 2 THEN (CASE WHEN s > 5000 THEN 1.5 WHEN s > 4000 THEN 1.3 WHEN s > 3000 THEN 1.2 WHEN s > 2000 THEN 1.0 WHEN s > 1000 THEN 0.9 ELSE 0 END)
             WHEN g > 1.5 THEN (CASE WHEN s > 5000 THEN 1.3 WHEN s > 4000 THEN 1.1 WHEN s > 3000 THEN 1.0 WHEN s > 2000 THEN 0.8 WHEN s > 1000 THEN 0.7 ELSE 0 END)
             WHEN g > 1.2 THEN (CASE WHEN s > 5000 THEN 1.2 WHEN s > 4000 THEN 1.0 WHEN s > 3000 THEN 0.9 WHEN s > 2000 THEN 0.7 WHEN s > 1000 THEN 0.6 ELSE 0 END)
             WHEN g > 1 THEN (CASE WHEN s > 5000 THEN 1.0 WHEN s > 4000 THEN 0.9 WHEN s > 3000 THEN 0.8 WHEN s > 2000 THEN 0.6 WHEN s > 1000 THEN 0.5 ELSE 0 END)
             WHEN g > 0.8 THEN (CASE WHEN s > 5000 THEN 0.9 WHEN s > 4000 THEN 0.7 WHEN s > 3000 THEN 0.6 WHEN s > 2000 THEN 0.4 WHEN s > 1000 THEN 0.2 ELSE 0 END)
             ELSE 0.2 END AS beta
    FROM b
)
SELECT r.shop_id, r.shop_name, beta.g AS sales_rate_weighting, beta.s AS day_average_sales, CAST(beta.beta AS DOUBLE) AS beta,
       beta.last_12_months_avg_sales, coalesce(r.faked_rate, 0) AS faked_rate,
       least(beta.last_12_months_avg_sales * (1 - coalesce(r.faked_rate, 0)) * 30 * CAST(beta.beta AS DOUBLE), 500000) AS credit_line,
       beta.is_access
FROM faked_rate r JOIN beta ON r.shop_id = beta.shop_id
