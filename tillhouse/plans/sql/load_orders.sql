-- The order table after loading its feed into an empty warehouse.
-- depends_on: loaded_orders
SELECT * EXCLUDE (batch_id, location_id, extract_date, position) FROM loaded_orders
