WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), word_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([words[start:start + 7] FOR start IN range(1, len(words) - 6)]) AS eight
    FROM split
), covered AS (
    SELECT doc_id, unnest(range(start, start + 8)) AS word
    FROM (FROM word_windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT word) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
           len(lines) AS n_lines,
           len([place FOR place IN range(2, len(words) + 1) IF words[place] = words[place - 1]]) AS n_doubled,
           len([word FOR word IN words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) AS n_lettered,
           len([word FOR word IN words IF word = upper(word) AND word <> lower(word)]) AS n_upper
    FROM split
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_doubled <= 3 * n_words
           AND 10 * n_symbols <= n_words AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 10 * n_lettered >= 7 * n_words AND 10 * n_upper <= 4 * n_words AS kept
FROM measured
