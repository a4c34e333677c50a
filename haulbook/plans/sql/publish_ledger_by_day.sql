SELECT record_date, count(*) AS row_count, sum(net_barrels) AS net_barrels,
       bool_or(action <> 'kept') AS rewritten
FROM ${load_tickets_ledger}
GROUP BY record_date
