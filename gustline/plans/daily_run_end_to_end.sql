SELECT * EXCLUDE (from_file) FROM text_summaries WHERE from_file
