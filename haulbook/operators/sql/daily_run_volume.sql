WITH ledger AS (FROM run_tickets) FROM ${run_volumes}
