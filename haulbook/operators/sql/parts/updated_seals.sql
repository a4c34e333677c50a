-- Given `batch` and `history`: the new seal history.
SELECT * EXCLUDE (action, retired) FROM ${marked_seals}
