WITH ledger AS ${upsert_changed_tickets}, batch AS ${direct_batch},
daily AS (SELECT *, NULL::VARCHAR AS set_by FROM tank_daily)
SELECT * EXCLUDE (set_by), set_by IS NOT NULL AS updated FROM ${updated_daily}
