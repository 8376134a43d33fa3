SELECT * FROM shipments_ingest
