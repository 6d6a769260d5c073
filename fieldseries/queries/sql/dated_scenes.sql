-- The images with their UTC day.
SELECT *, epoch_ms(time_ms)::DATE AS obs_date FROM scenes
