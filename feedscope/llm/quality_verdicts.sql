WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) steps(step) GROUP BY doc_id),
signals AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 40 * len(lines) AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (SELECT host, count(*) AS n, avg(failed::INT) AS rate FROM signals WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT avg(rate) AS mean, var_samp(rate) - mean * (1 - mean) * avg(1 / n) AS excess,
           if(excess > 0, least(greatest(mean * (1 - mean) * (1 - avg(1 / n)) / excess - 1, 2), 1e4), 1e4) AS strength
    FROM hosts
),
shrunk AS (SELECT host, rate, (n * rate + strength * mean) / (n + strength) AS host_failure_rate FROM hosts, prior),
judged AS (
    SELECT *, coalesce(least(rate, host_failure_rate) > 0.5, false) AS host_rejected
    FROM signals LEFT JOIN shrunk USING (host)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (failed OR host_rejected) AS kept, host, host_failure_rate, host_rejected
FROM judged
