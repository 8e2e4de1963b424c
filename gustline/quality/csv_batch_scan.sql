SELECT * EXCLUDE (record_no) FROM landed_records
