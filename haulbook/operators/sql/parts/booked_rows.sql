-- Given `batch`: the ledger row of each staged row.
WITH fractions AS (
    SELECT *,
           open_numer / if(true_fractions, nullif(open_denom, 0), 4) AS open_part,
           close_numer / if(true_fractions, nullif(close_denom, 0), 4) AS close_part
    FROM batch
)
SELECT record_id, tank_id, ticket_number, record_date, ticket_date, record_date AS run_close_date,
       1 AS actual_estimated_flag, 2 AS use_hauler_barrels_flag,
       product_code, product_type, oil_water_run_flag,
       9 AS disposition_code, 8 AS run_or_disposition_flag, 17 AS data_source_code,
       if(gross_barrels = 0, net_barrels, gross_barrels) AS gross_barrels,
       net_barrels, net_barrels AS allocated_oil_barrels,
       open_feet, open_inch, 4 * open_part AS open_quarter,
       12::DOUBLE * open_feet + open_inch + open_part AS open_total_inches,
       close_feet, close_inch, 4 * close_part AS close_quarter,
       12::DOUBLE * close_feet + close_inch + close_part AS close_total_inches,
       open_meter AS open_odometer, close_meter AS close_odometer,
       open_temperature, close_temperature, observed_temperature,
       api_gravity AS converted_gravity, observed_gravity AS actual_gravity, bsw_percent,
       223::BIGINT AS purchaser_id, hauler_id, seal_off, seal_on,
       2 AS calculation_status_flag, 2 AS api_version,
       run_time::DATE AS user_date_stamp, strftime(run_time, '%H:%M:%S.%g') AS user_time_stamp,
       16::BIGINT AS user_id, 2 AS delete_flag
FROM fractions
