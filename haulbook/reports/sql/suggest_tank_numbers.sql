-- DuckDB counts edits in bytes, so each pair is rewritten with one ASCII letter per character.
WITH typed AS ${typed_tickets},
stuck AS (
    SELECT lease, tank_key, count(*) AS tickets
    FROM typed SEMI JOIN (FROM ${pending_reasons} WHERE reason = 'no_match') USING (record_id)
    WHERE lease <> '' AND tank_key <> ''
    GROUP BY ALL
), known AS (
    SELECT lease, tank_key AS other FROM typed WHERE record_status = 1
    UNION SELECT lease, tank_key FROM ${tank_links}
), pairs AS (
    SELECT lease, tank_key, other, list_distinct(string_split(tank_key || other, '')) AS letters
    FROM stuck JOIN known USING (lease)
    WHERE other NOT IN ('', tank_key)
), scored AS (
    SELECT lease, tank_key, other, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(tank_key, '')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(other, '')], '')
    )::INTEGER AS distance
    FROM pairs
)
SELECT lease, tank_key, tickets, other AS suggested_key, distance
FROM stuck LEFT JOIN (FROM scored WHERE distance <= 2) USING (lease, tank_key)
QUALIFY row_number() OVER (PARTITION BY lease, tank_key ORDER BY distance, other) = 1
