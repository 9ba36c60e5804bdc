WITH split AS (
    SELECT doc_id, source,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (FROM windows QUALIFY count(text) OVER (PARTITION BY doc_id, text) > 1), range(3) AS r(shift)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, source, n_symbols,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 50 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_words' END,
            CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols' END,
            CASE WHEN 100 * n_dup_lines > 70 * len(lines) THEN 'repeated_lines' END,
            CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END
        ) AS broken_rules
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS size, count_if(broken_rules <> '')::DOUBLE AS failures,
        sum(failures) OVER () / sum(size) OVER () AS mean
    FROM judged
    WHERE source IS NOT NULL
    GROUP BY source
), spread AS (
    SELECT sum(size * (failures / size - mean) ** 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1)
            AS excess,
        sum(size) - sum(size ** 2) / sum(size) - (count(*) - 1) AS freedom
    FROM hosts
), shrunk AS (
    SELECT source,
        CASE WHEN excess > 0 AND freedom > 0 THEN least(greatest(freedom / excess - 1, 2), 200)
            ELSE 200 END AS strength,
        (failures + mean * strength) / (size + strength) AS rate,
        rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (size + strength + 1)) > mean AS blocked
    FROM hosts, spread
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    broken_rules = '' AND blocked IS NOT TRUE AS kept,
    broken_rules, rate AS host_failure_rate, blocked IS TRUE AS host_blocked
FROM judged LEFT JOIN shrunk USING (source)
