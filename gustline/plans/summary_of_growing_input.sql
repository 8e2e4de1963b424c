SELECT * FROM daily_summaries
