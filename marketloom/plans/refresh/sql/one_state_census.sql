-- The prepared census rows of state 07.
-- uses: prepared_census
FROM prepared_census WHERE area_fips LIKE '07%'
