WITH RECURSIVE named AS (
    SELECT row_id, traveler_tax_id AS tax_id, agency_code AS code, @fold(traveler_name) AS name
    FROM raw_trips WHERE traveler_name <> 'NOME RESERVADO'
),
members AS (
    SELECT *, CASE WHEN tax_id IS NULL AND code IS NULL THEN row_id
        ELSE min(row_id) OVER (PARTITION BY tax_id, code, name) END AS profile
    FROM named
),
profiles AS (SELECT DISTINCT profile, tax_id, code, name FROM members),
others(other, other_tax_id, other_code, other_name) AS (FROM profiles),
links AS MATERIALIZED (
    SELECT profile, other FROM profiles JOIN others ON code = other_code AND name = other_name
    UNION
    SELECT profile, other FROM profiles JOIN others ON tax_id = other_tax_id
    WHERE
    @one_edit_from(other_name)
),
reached AS (
    SELECT profile, profile AS origin FROM profiles
    UNION
    SELECT other, origin FROM reached JOIN links USING (profile)
)
SELECT row_id, person_id, count(DISTINCT name) OVER (PARTITION BY person_id) AS name_count
FROM members
JOIN (SELECT profile, min(origin) AS person_id FROM reached GROUP BY ALL) USING (profile)
