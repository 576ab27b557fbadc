-- One row for each use of a term in a tokenized tweet.
SELECT * EXCLUDE (tokens, terms, words), unnest(terms) AS term FROM input
