WITH {experiments_base}
SELECT r.experiment_id, rec.run_id, rec.key, rec.step, rec.value, rec.logged_at
FROM rec LEFT JOIN runs r USING (run_id)
