-- An expression: the distance between the positions of the rows a and b.
2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
)))
