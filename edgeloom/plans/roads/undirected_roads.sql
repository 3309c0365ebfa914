SELECT src, dst, score FROM roads UNION ALL SELECT dst, src, score FROM roads
