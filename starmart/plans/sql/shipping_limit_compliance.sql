-- Reference result of shipping_limit_compliance; appended to warehouse.sql.
SELECT i.seller_id, count(*) AS shipped_items,
       count(*) FILTER (WHERE o.carrier_at > i.shipping_limit_at) AS missed_items,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * (count(*) FILTER (WHERE o.carrier_at > i.shipping_limit_at)) + (count(*))) // (2 * (count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS missed_pct
FROM i JOIN o ON o.order_id = i.order_id
WHERE o.carrier_at IS NOT NULL AND i.shipping_limit_at IS NOT NULL GROUP BY i.seller_id
