SELECT model, column_name, test_name, ticker, severity, value AS bad_value, batch_id
FROM {{tested_values}}
JOIN {{declared_tests}} USING (model, column_name, test_name)
WHERE fails
