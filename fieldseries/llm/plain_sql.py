"""What some of the ready-made queries return, stated in plain SQL for DuckDB. The tests compare the two."""

LINE_FREQUENCY_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
        range(3) steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
        regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]', '0', 'g') AS plain
    FROM (SELECT doc_id, host, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(line_words) > 0
), boilerplate AS (
    SELECT host, plain, true AS removed
    FROM lines
    GROUP BY host, plain
    HAVING count(DISTINCT doc_id) > 4
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(removed) AS lost_lines,
        sum(len(line_words)) FILTER (removed) AS lost_words
    FROM lines LEFT JOIN boilerplate USING (host, plain)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(lost_lines, 0) AS n_removed_lines,
        coalesce(lost_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(25, 0.5 * n_words) AS kept,
    n_removed_lines, n_removed_words
FROM counts
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), frequent AS (
    SELECT lang, array_to_string(words[place : place + size - 1], ' ') AS phrase, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces), range(1, 6) sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), candidates AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM frequent WHERE len(words) > 1
), inner_parts AS (
    SELECT lang, array_to_string(words[low : high], ' ') AS part, a AS longer
    FROM candidates, range(1, 6) lows(low), range(1, 6) highs(high)
    WHERE low < high AND high <= len(words) AND high - low + 1 < len(words)
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, first_part.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score, cut
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) cuts
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) totals ON totals.lang = cuts.lang
    JOIN frequent first_part ON first_part.lang = cuts.lang AND first_part.phrase = array_to_string(words[:cut], ' ')
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[cut + 1:], ' ')
    WHERE NOT EXISTS (FROM inner_parts WHERE inner_parts.lang = cuts.lang AND part = cuts.phrase AND longer >= a)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest
QUALIFY rank <= 2000
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), cases AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step::INTEGER AS step, letter, count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails, count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM cases
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""
