WITH patterns AS (
    SELECT [
        '(http://|https://|www\.)[^\s\x0B]+',
        '<[^>]+>|&[A-Za-z]+;',
        '@\w+',
        '#\w+',
        '[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]'
    ] AS pattern
),
kept AS (
    SELECT coalesce(author, '') AS author, text, (FROM patterns) AS pattern
    FROM {posts | judged}
    WHERE outcome = 'kept'
),
stages AS (
    SELECT *,
        regexp_replace(text, pattern[1], '', 'g') AS no_links,
        regexp_replace(no_links, pattern[2], '', 'g') AS no_markup,
        regexp_replace(no_markup, pattern[3], '', 'g') AS no_mentions,
        regexp_replace(no_mentions, pattern[4], '', 'g') AS no_hashtags
    FROM kept
),
searched AS (
    SELECT author, unnest(['link', 'markup', 'mention', 'hashtag', 'emoji']) AS noise,
        regexp_extract_all(
            unnest([text, no_links, no_markup, no_mentions, no_hashtags]), unnest(pattern)
        ) AS found
    FROM stages
)
SELECT author, noise, count(*) AS row_count, sum(len(found))::BIGINT AS pieces,
    sum(length(array_to_string(found, '')))::BIGINT AS characters
FROM searched
WHERE len(found) > 0
GROUP BY ALL
