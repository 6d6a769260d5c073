-- Daily soil profiles.
-- uses: all_network_days
SELECT * EXCLUDE (under_snow) FROM all_network_days WHERE NOT under_snow
