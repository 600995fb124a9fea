WITH {experiments_base}
SELECT l.run_id, 'final_' || translate(l.key, '()/', '___') AS name, l.value
FROM latest l JOIN runs USING (run_id)
