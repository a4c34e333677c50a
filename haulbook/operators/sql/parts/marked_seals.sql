-- Given `batch` and `history`: each tank's list of seals, folded over its tickets one at a time.
-- A ticket is written as the seal that it would add, once to fit it and once to remove the old one.
WITH keyed AS (
    SELECT *, lower(rtrim(seal_number, ' ')) AS number,
           lower(rtrim(seal_number_removed, ' ')) AS removed,
           date_on || lower(rtrim(ticket_number_on, ' ')) AS slot
    FROM (
        SELECT *, NULL AS turn, 'kept' AS action, false AS retired FROM history
        UNION ALL
        SELECT tank_id, 3, seal_on, seal_off, seal_type, 1, record_date, '00:00', DATE '2999-01-01',
               ticket_number, run_time::DATE, strftime(run_time, '%H:%M:%S.%g'), 16,
               route || record_order, 'inserted', unnest([false, true])
        FROM batch WHERE rtrim(seal_on, ' ') <> ''
    )
), objects AS (
    SELECT coalesce(list(keyed) FILTER (turn IS NULL), []) AS filed,
           coalesce(list([keyed] ORDER BY turn, retired) FILTER (turn IS NOT NULL), []) AS steps
    FROM keyed GROUP BY object_type, object_id
), folded AS (
    SELECT unnest(list_reduce([filed] || steps, lambda seals, step: CASE
        WHEN step[1].retired THEN list_transform(seals, lambda s: CASE
            WHEN s.number = step[1].removed THEN struct_update(
                s, on_flag := 2, retired := true, user_date_stamp := step[1].user_date_stamp,
                user_time_stamp := step[1].user_time_stamp, user_id := step[1].user_id)
            ELSE s END)
        WHEN len(list_filter(seals, lambda s: s.number = step[1].number)) > 0 THEN seals
        WHEN len(list_filter(seals, lambda s: s.slot = step[1].slot)) = 0 THEN seals || step
        ELSE list_transform(seals, lambda s: CASE
            WHEN s.slot = step[1].slot THEN struct_update(
                step[1], on_flag := s.on_flag, retired := s.retired, time_on := s.time_on,
                date_off := s.date_off, ticket_number_on := s.ticket_number_on,
                action := if(s.action = 'kept', 'updated', s.action))
            ELSE s END)
    END), recursive := true)
    FROM objects
)
SELECT * EXCLUDE (turn, number, removed, slot) FROM folded
