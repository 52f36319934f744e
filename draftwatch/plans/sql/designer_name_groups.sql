-- uses: document_designers
WITH RECURSIVE spelt AS (
    SELECT
        designer,
        count(*) AS documents,
        translate(regexp_replace(lower(designer), '[ .]', '', 'g'), 'ёaceot', 'еасеот') AS name
    FROM document_designers
    WHERE designer IS NOT NULL
    GROUP BY designer
),
cuts AS (
    SELECT name, nth, substr(name, 1, nth - 1) || substr(name, nth + 1) AS rest
    FROM (SELECT DISTINCT name, unnest(generate_series(1, length(name))) AS nth FROM spelt)
),
typos (near, far) AS (
    SELECT own.name, other.name FROM cuts AS own JOIN cuts AS other USING (nth, rest)
    UNION SELECT cuts.name, spelt.name FROM cuts JOIN spelt ON spelt.name = cuts.rest
    UNION SELECT spelt.name, cuts.name FROM cuts JOIN spelt ON spelt.name = cuts.rest
),
reached (designer, name) AS (
    SELECT designer, name FROM spelt
    UNION
    SELECT designer, far
    FROM reached
    JOIN typos ON near = name
    WHERE least(length(near), length(far)) >= 8 AND right(near, 2) = right(far, 2)
)
SELECT
    own.designer,
    own.documents,
    first(other.designer ORDER BY other.documents DESC, other.designer) AS canonical,
    count(*) AS spellings
FROM spelt AS own
JOIN reached USING (designer)
JOIN spelt AS other ON other.name = reached.name
GROUP BY own.designer, own.documents
