"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM tokens WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (
            SELECT * FROM windows WHERE three IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
        )
    )
    GROUP BY doc_id
), stop_list AS (
    SELECT unnest(regexp_extract_all('
        the of and to a in is that for it with as was on be by are this from at or have
        der die das und den von zu mit ist nicht ein eine sich auf für des dem im als
        le la les de du et un une en que qui dans pour est au sur
        el los las y del se por con para su al lo no es', '\S+')) AS word
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words FROM tokens
    WHERE word IN (SELECT unnest([word, upper(word[1]) || word[2:]]) FROM stop_list)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, text, lines, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_stop_words, 0) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
), verdicts AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) > 0.4 * word_chars
            THEN 'few_letters' END,
        CASE WHEN len(regexp_extract_all(text, '\p{Lu}')) > 0.4 * word_chars THEN 'shouting' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_words' END,
        CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
        CASE WHEN len(list_filter(lines, lambda l: regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')))
            > 0.9 * len(lines) THEN 'bullet_lines' END,
        CASE WHEN len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[\s\v]*$')))
            > 0.5 * len(lines) THEN 'cut_off_lines' END
    ) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM verdicts
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place,
        count(DISTINCT doc_id) OVER (PARTITION BY lines.source, bare) AS n_pages,
        bare <> '' AND n_pages >= 3 AND 50 * n_pages > site_pages AS dropped
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
), rebuilt AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
        count(*) FILTER (dropped) AS n_removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
