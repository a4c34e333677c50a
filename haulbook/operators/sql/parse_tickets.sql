SELECT record_id, ticket_date, open_ts::DATE AS open_date, close_ts::DATE AS close_date,
       open_meter AS open_odometer, close_meter AS close_odometer,
       gross_barrels, net_barrels, bsw_percent, open_feet, open_inch, open_numer, open_denom,
       close_feet, close_inch, close_numer, close_denom, well_formed
FROM ${typed_tickets}
