-- Posts with the `outcome` of the cleaning rules.
SELECT *, CASE
    WHEN text IS NULL THEN 'no_text'
    WHEN regexp_matches(text, '^RT @\w+') THEN 'retweet'
    WHEN regexp_full_match(text, '[\s\x0B]*@\w+[\s\x0B]*') THEN 'name_only'
    WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
    ELSE 'kept'
END AS outcome
FROM input
