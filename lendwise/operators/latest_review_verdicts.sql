-- Latest analyst verdict per reviewed order.
SELECT order_id, arg_max(verdict, (reviewed_at, review_id)) AS verdict, max(reviewed_at) AS reviewed_at, count(*) AS reviews,
       count(DISTINCT verdict) > 1 AS changed
FROM order_reviews GROUP BY order_id
