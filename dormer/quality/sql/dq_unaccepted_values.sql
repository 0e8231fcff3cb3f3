SELECT column_name, bad_value AS value, count(*) AS failing_rows
FROM (${dq_quarantine})
WHERE test_name = 'accepted_values'
GROUP BY ALL
