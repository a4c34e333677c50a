-- Given `batch`: the columns that a stored batch shows.
SELECT record_id, tank_id, ticket_number, ticket_date, record_date, volume_date, match_count,
       tank_name, product_code, product_type, oil_water_run_flag, hauler_id, seal_type,
       seal_off, seal_on, gross_barrels, net_barrels, open_feet, open_inch, open_numer, open_denom,
       close_feet, close_inch, close_numer, close_denom
FROM batch
