-- Each person's place in the chains of management.
WITH RECURSIVE people AS (SELECT DISTINCT employee_code FROM employee WHERE employee_code NOT IN ('', 'nan', 'None')),
links AS (
    SELECT DISTINCT employee_code AS person, manager_code AS manager
    FROM employee
    WHERE employee_code IN (FROM people) AND manager_code IN (FROM people) AND employee_code <> manager_code
),
chains(person, superior) AS (
    SELECT person, manager FROM links
    UNION
    SELECT chains.person, manager FROM chains JOIN links ON links.person = superior
),
levels(employee_code, depth, top_code) USING KEY (employee_code) AS (
    SELECT employee_code, 0, employee_code FROM people WHERE employee_code NOT IN (SELECT person FROM links)
    UNION ALL
    SELECT person, min(depth) + 1, min(top_code)
    FROM levels JOIN links ON manager = employee_code
    WHERE person NOT IN (SELECT employee_code FROM recurring.levels)
    GROUP BY person
)
SELECT
    employee_code, depth, top_code,
    (SELECT count(*) FROM links WHERE manager = employee_code) AS direct_reports,
    (SELECT count(*) FROM chains WHERE superior = employee_code AND person <> superior) AS all_reports
FROM people LEFT JOIN levels USING (employee_code)
