-- The labels that a model can learn from.
SELECT * FROM input WHERE tweet IS NOT NULL AND sentiment BETWEEN 0 AND 3
