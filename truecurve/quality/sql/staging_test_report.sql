SELECT
    model, column_name, test_name, severity, count(*) FILTER (fails) AS failing_rows,
    if(failing_rows = 0, 'pass', severity) AS verdict
FROM {{declared_tests}}
LEFT JOIN {{tested_values}} USING (model, column_name, test_name)
GROUP BY model, column_name, test_name, severity
