SELECT * EXCLUDE (from_file) FROM text_summaries WHERE NOT from_file
