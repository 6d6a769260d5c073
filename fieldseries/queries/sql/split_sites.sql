-- Every site's split, and the faults in the held-out list.
-- uses: clean_panel
WITH listed AS (
    SELECT site, count(*) AS entries, max(split) AS listed_as FROM holdout_sites WHERE site IS NOT NULL GROUP BY site
), judged AS (
    SELECT site, listed_as,
        CASE WHEN known IS NULL THEN 'unknown_site'
            WHEN entries > 1 THEN 'listed_twice'
            WHEN entries = 1 AND coalesce(listed_as, '') NOT IN ('validation', 'test') THEN 'bad_split' END AS reason
    FROM (SELECT DISTINCT site, true AS known FROM clean_panel) FULL JOIN listed USING (site)
)
SELECT site, if(reason IS NULL, coalesce(listed_as, 'train'), 'rejected') AS split, reason FROM judged
