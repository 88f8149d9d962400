WITH RECURSIVE walks AS (
    SELECT label, new_label AS reached, [label] AS passed FROM label_aliases
    UNION ALL
    SELECT w.label, a.new_label, list_append(w.passed, a.label)
    FROM walks w
    JOIN label_aliases a ON a.label = w.reached
    WHERE NOT list_contains(w.passed, a.label)
),
ended AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT label FROM label_aliases)
)
SELECT label, reached AS last_label, len(passed)::INTEGER AS rewrites, reached IS NULL AS loops
FROM label_aliases
LEFT JOIN ended USING (label)
