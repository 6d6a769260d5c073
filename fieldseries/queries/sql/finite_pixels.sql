-- The distinct pixels, with bands that are not finite as null.
SELECT DISTINCT image_id, x, y, scl,
    if(isfinite(COLUMNS(* EXCLUDE (image_id, x, y, scl))), COLUMNS(* EXCLUDE (image_id, x, y, scl)), NULL) AS "\0"
FROM pixels
