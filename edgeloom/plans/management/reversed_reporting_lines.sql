SELECT r.dst AS src, r.src AS dst, weight, relationship FROM reporting_lines r
