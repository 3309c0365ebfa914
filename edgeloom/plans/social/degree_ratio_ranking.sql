WITH incoming AS (
    SELECT dst AS id, count(*) AS in_degree FROM relationships WHERE dst IS NOT NULL GROUP BY dst
), outgoing AS (
    SELECT src AS id, count(*) AS out_degree FROM relationships WHERE src IS NOT NULL GROUP BY src
)
SELECT id, in_degree, out_degree, in_degree / out_degree AS degree_ratio,
    row_number() OVER (ORDER BY in_degree / out_degree DESC, id) AS place
FROM incoming JOIN outgoing USING (id)
