-- Each row once per saved model, with that model's verdict on its tweet.
WITH tweets AS (
    SELECT tweet, row_number() OVER (ORDER BY tweet) AS tweet_no
    FROM (SELECT DISTINCT tweet FROM input)
),
uses AS (SELECT tweet_no, term FROM {tweets | tokenized | term_uses}),
sums AS (
    SELECT tweet_no, model_id, sum(idf * weight_0) AS s0, sum(idf * weight_1) AS s1,
        sum(idf * weight_2) AS s2, sum(idf * weight_3) AS s3
    FROM {uses | hashed} JOIN model_weights USING (bucket_no)
    GROUP BY ALL
),
verdicts AS (
    SELECT tweet, model_id,
        [intercept_0 + coalesce(s0, 0), intercept_1 + coalesce(s1, 0),
            intercept_2 + coalesce(s2, 0), intercept_3 + coalesce(s3, 0)] AS scores,
        [exp(score - list_max(scores)) FOR score IN scores] AS odds,
        (list_position(scores, list_max(scores)) - 1)::INT AS class_no
    FROM (SELECT * FROM tweets, saved_models) LEFT JOIN sums USING (tweet_no, model_id)
)
SELECT input.*, model_id, [odd / list_sum(odds) FOR odd IN odds] AS probability, class_no,
    ['fires', 'robbery', 'accident', 'crime'][class_no + 1] AS class_name
FROM input JOIN verdicts USING (tweet)
