-- The crosswalk's tank entries with their keys.
SELECT lower(rtrim(lease_number, ' ')) AS lease,
       lower(rtrim(coalesce(nullif(ltrim(external_id, '0'), ''), external_id), ' ')) AS tank_key,
       tank_id
FROM crosswalk
WHERE lower(rtrim(kind, ' ')) = 'tank' AND lease_number IS NOT NULL AND external_id IS NOT NULL
