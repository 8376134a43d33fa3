SELECT shipment_id, count(*) AS records,
       COALESCE(list_sort(list_distinct(list(truck_id) FILTER (WHERE truck_id IS NOT NULL))), []) AS trucks,
       COALESCE(list_sort(list_distinct(list(origin) FILTER (WHERE origin IS NOT NULL))), []) AS origins
FROM shipments_upsert GROUP BY shipment_id HAVING count(*) >= 2
