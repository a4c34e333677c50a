(WITH profiled AS (FROM inbox) SELECT 'inbox' AS table_name, * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM tanks) SELECT 'tanks', * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM crosswalk) SELECT 'crosswalk', * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM seal_types) SELECT 'seal_types', * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM run_tickets) SELECT 'run_tickets', * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM tank_daily) SELECT 'tank_daily', * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM seals) SELECT 'seals', * FROM ${column_profile})
UNION ALL (WITH profiled AS (FROM strapping) SELECT 'strapping', * FROM ${column_profile})
