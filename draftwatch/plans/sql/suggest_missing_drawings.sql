-- uses: designation_register
SELECT
    own.designation,
    other.designation AS drawing_designation,
    nth::INT AS digit_position,
    (count(*) OVER (PARTITION BY own.designation))::INT AS suggestions
FROM (FROM designation_register WHERE state = 'no_drawing') AS own
JOIN (FROM designation_register WHERE state = 'no_document') AS other
    ON hamming(own.designation, other.designation) = 1
JOIN generate_series(1, 21) AS places (nth) ON own.designation[nth] <> other.designation[nth]
