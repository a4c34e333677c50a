-- One row per ticket and number field that has text; value is null if the text is no number.
WITH sent AS (
    UNPIVOT (
        SELECT record_id, gross_barrels, net_barrels, bsw_percent,
               open_feet, open_inch, open_numer, open_denom,
               close_feet, close_inch, close_numer, close_denom
        FROM inbox
    ) ON COLUMNS(* EXCLUDE (record_id)) INTO NAME field VALUE raw_value
)
SELECT record_id, field, raw_value,
       CASE
           WHEN trim(raw_value, ' ') = '' THEN 0
           WHEN field NOT IN ('gross_barrels', 'net_barrels', 'bsw_percent') THEN
               CASE WHEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *')
                    THEN try_cast(raw_value AS INTEGER) END
           WHEN regexp_full_match(
                    raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(raw_value AS DOUBLE)) THEN try_cast(raw_value AS DOUBLE)
       END AS value
FROM sent
