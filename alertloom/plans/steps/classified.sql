-- Adds the newest model's verdict on each tweet.
WITH unscored AS (SELECT * FROM input)
SELECT * FROM {unscored | scored} WHERE model_id = (SELECT max(model_id) FROM saved_models)
