SELECT table_name, column_name, rule, count(*) FILTER (is_broken) AS violations
FROM broken_constraints
GROUP BY ALL
