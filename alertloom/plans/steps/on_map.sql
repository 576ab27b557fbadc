-- The documents with a real point.
SELECT * FROM input WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0)
