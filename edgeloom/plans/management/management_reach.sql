WITH RECURSIVE edges AS (
    SELECT * FROM reporting_lines
    WHERE src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people) AND src <> dst AND relationship = 'manager'
), reached(manager, report, hops) USING KEY (manager, report) AS (
    SELECT DISTINCT src, dst, 1::BIGINT FROM edges
    UNION ALL
    SELECT DISTINCT r.manager, e.dst, r.hops + 1
    FROM reached r JOIN edges e ON e.src = r.report
    LEFT JOIN recurring.reached known ON known.manager = r.manager AND known.report = e.dst
    WHERE known.report IS NULL
)
SELECT manager AS id, count(*) FILTER (hops = 1) AS direct_reports, count(*) FILTER (report <> manager) AS all_reports,
    max(hops) FILTER (report <> manager) AS depth, bool_or(report = manager) AS in_cycle
FROM reached GROUP BY manager
