-- The batch of the crosswalk route when it runs alone.
SELECT * FROM ${matched_tickets} WHERE route = 'mapped'
