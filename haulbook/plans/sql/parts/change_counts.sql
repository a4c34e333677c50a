-- Given `old_rows` and `new_rows`: their sizes and the sizes of their differences as bags.
SELECT (SELECT count(*) FROM old_rows) AS rows_before,
       (SELECT count(*) FROM (FROM old_rows EXCEPT ALL FROM new_rows)) AS rows_removed,
       (SELECT count(*) FROM (FROM new_rows EXCEPT ALL FROM old_rows)) AS rows_added,
       (SELECT count(*) FROM new_rows) AS rows_after
