SELECT * FROM shipments_upsert
