-- The batch of the direct route.
SELECT * FROM ${matched_tickets} WHERE route = 'direct'
