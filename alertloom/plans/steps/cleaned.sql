-- The judged posts that are kept, with their text cleaned.
SELECT * REPLACE (
    text.regexp_replace('(http://|https://|www\.)[^\s\x0B]+', '', 'g')
        .regexp_replace('<[^>]+>|&[A-Za-z]+;', '', 'g')
        .regexp_replace('@\w+', '', 'g')
        .regexp_replace('#\w+', '', 'g')
        .regexp_replace('[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]', '', 'g')
        .regexp_replace(' +', ' ', 'g')
        .trim(' ') AS text
)
FROM input
WHERE outcome = 'kept'
