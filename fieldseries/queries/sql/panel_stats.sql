-- The dimensions of each split.
-- uses: pack_sequences
SELECT split, sum(len(features))::BIGINT AS samples, max(len(features))::INT AS timesteps,
    max(len(features[1]))::INT AS features, count(*) AS sites,
    sum(list_sum(observed::INT[]))::BIGINT AS observed_samples,
    count(*) FILTER (NOT list_bool_or(observed)) AS empty_sites
FROM pack_sequences
GROUP BY split
