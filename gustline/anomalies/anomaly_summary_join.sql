SELECT turbine_id, timestamp, date, power_output, deviation_sigmas,
    daily_summaries.* EXCLUDE (turbine_id, date)
FROM validated JOIN daily_summaries USING (turbine_id, date)
WHERE is_anomaly
