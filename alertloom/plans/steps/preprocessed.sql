-- The texts that the live rules keep, cleaned: originals with mostly words of the training set.
-- Foreign stop words do not count where a text has two different ones. Other scripts are refused.
WITH offered AS (SELECT *, 'en' AS lang FROM input),
labelled AS (SELECT tweet AS text, 'kept' AS outcome FROM training_set),
uses AS (SELECT unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM {labelled | cleaned}),
worded AS (
    SELECT * EXCLUDE (line_count, place, tweet, name),
        regexp_extract_all(lower(text[length(place) + 1:]), '\pL+') AS words,
        (SELECT list(DISTINCT word) FROM uses) AS english
    FROM {offered | judged | cleaned | split}
),
marked AS (
    SELECT *, list_distinct([
        word FOR word IN words IF list_contains([
            'al', 'de', 'del', 'el', 'en', 'entre', 'la', 'las', 'los', 'por', 'que', 'un', 'una',
            'à', 'au', 'aux', 'dans', 'des', 'du', 'et', 'le', 'les', 'près', 'sur', 'une',
            'auf', 'das', 'dem', 'der', 'ein', 'eine', 'einem', 'einer', 'im', 'und'
        ], word)
    ]) AS foreign_words,
    len([word FOR word IN words IF NOT regexp_matches(word, '\p{Latin}')]) AS not_latin
    FROM worded
)
SELECT * EXCLUDE (lang, outcome, words, english, foreign_words, not_latin)
FROM marked
WHERE english IS NULL
    OR 2 * len([
        word FOR word IN words IF list_contains(english, word)
            AND NOT (len(foreign_words) > 1 AND list_contains(foreign_words, word))
    ]) >= len(words) AND NOT (not_latin > 1 AND 5 * not_latin >= len(words))
