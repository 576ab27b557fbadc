-- The latest fetch of each post.
SELECT * FROM input QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
