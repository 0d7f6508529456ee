SELECT run_ts, task_name, outcome, details
FROM run_log
ORDER BY run_ts DESC NULLS FIRST, task_name ASC NULLS LAST, outcome ASC NULLS LAST, details ASC NULLS LAST
LIMIT 20
