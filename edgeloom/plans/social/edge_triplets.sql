SELECT src, s.name AS src_name, s.age AS src_age, relationship, dst, d.name AS dst_name, d.age AS dst_age
FROM relationships JOIN people s ON s.id = src JOIN people d ON d.id = dst
