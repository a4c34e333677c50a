-- Given `profiled`: per column, its rows and nulls and, for text, its blanks and greatest length.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM profiled)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, (SELECT count(*) FROM profiled) AS row_count,
       (SELECT count(*) FROM profiled) - count(cell) AS null_count,
       if(column_type = 'VARCHAR', count(*) FILTER (rtrim(cell, ' ') = ''), NULL) AS empty_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL)::INTEGER AS max_length
FROM (DESCRIBE FROM profiled) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
