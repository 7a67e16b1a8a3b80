-- uses: dated_orders located_shops
-- Shops with orders in the twelve business months but no usable location.
SELECT shop_id, count(*) AS orders FROM dated_orders
WHERE month_lag IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM located_shops)
GROUP BY shop_id
