SELECT * EXCLUDE (row_id, load_id, loaded_at, traveler_tax_id, job_role) FROM silver_trips
