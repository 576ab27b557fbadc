SELECT zoom::INT AS zoom, least(floor((lng + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS tile_x,
    floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
    count(*) AS docs
FROM (SELECT *, unnest(range(17)) AS zoom FROM {index_docs | on_map} WHERE abs(lat) <= 85.05)
GROUP BY 1, 2, 3
