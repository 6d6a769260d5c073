-- The point answers typed, dated and without repeats.
SELECT DISTINCT site, product, scene_id, time_ms, epoch_ms(time_ms)::DATE AS obs_date,
    [
        try_cast(answer AS DOUBLE)
        FOR answer IN [COLUMNS(* EXCLUDE (site, product, scene_id, time_ms, longitude, latitude))]
        IF regexp_full_match(answer, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(answer AS DOUBLE))
    ][1] AS "\0"
FROM point_samples
