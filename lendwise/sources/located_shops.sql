-- Shops with both coordinates.
SELECT shop_id, shop_lng, shop_lat FROM shop_locations
WHERE shop_id IS NOT NULL AND shop_lng IS NOT NULL AND shop_lat IS NOT NULL
