-- The towers' daily table.
-- uses: all_tower_days
SELECT * FROM all_tower_days WHERE ts >= 0 OR ts IS NULL
