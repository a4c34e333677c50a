-- Given `batch` and `numbered_ledger`: every matching pair, and whether it calls for an update.
SELECT s.record_id, s.tank_id, s.route, s.record_order, t.row_id,
       t.record_date AS ledger_date, t.net_barrels AS ledger_net,
       s.route = 'mapped' OR coalesce(t.net_barrels <> s.net_barrels, false) AS updates
FROM batch s JOIN numbered_ledger t
  ON t.tank_id = s.tank_id AND t.delete_flag <> 1 AND abs(t.record_date - s.record_date) <= 2
 AND lower(rtrim(t.ticket_number, ' ')) = lower(rtrim(s.ticket_number, ' '))
