WITH texts AS (SELECT *, coalesce(text, '') AS tweet FROM posts)
SELECT id, timezone('UTC', fetched_at) AS fetched_at, lang,
    len(regexp_extract_all(tweet, '[^\s\x0B]+'))::INT AS word_count,
    (word_count - len(words))::INT AS stop_count,
    CASE
        WHEN coalesce(lang, 'und') = 'und' THEN word_count > 0 AND 10 * stop_count >= word_count
        ELSE lang = 'en'
    END AS is_english
FROM {texts | tokenized}
