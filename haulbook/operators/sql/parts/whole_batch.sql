-- The batch of a whole load: a ticket takes the crosswalk route only if it has no direct match.
SELECT * FROM ${matched_tickets} QUALIFY route = min(route) OVER (PARTITION BY record_id)
