-- The county rows of the selected slices, each line read under its own header.
WITH split AS (
    SELECT file_name, source_url,
        [lower(trim(name, ' "' || chr(65279))) FOR name IN string_split(header, ',')] AS names,
        [if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM qcew_slice_lines
    WHERE regexp_matches(file_name, 'qcew_202[345]_q[1-4]_industry_(23|52|54|56|62|72)\.csv$')
),
named AS (
    SELECT file_name, source_url,
        map(names, [if(x IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, x)
            FOR x IN list_resize(fields, len(names))]) AS f
    FROM split
)
SELECT file_name AS source_file_name, source_url,
    trim(f['area_fips'], E' \t') AS area_fips, trim(f['own_code'], E' \t') AS own_code,
    replace(trim(f['industry_code'], E' \t'), '-', '_') AS industry_code, f['agglvl_code'] AS agglvl_code,
    trim(f['size_code'], E' \t') AS size_code,
    f['year'] AS year, f['qtr'] AS qtr, f['disclosure_code'] AS disclosure_code, f['area_title'] AS area_title,
    f['own_title'] AS own_title, f['industry_title'] AS industry_title, f['agglvl_title'] AS agglvl_title,
    f['size_title'] AS size_title, f['qtrly_estabs'] AS qtrly_estabs, f['month1_emplvl'] AS month1_emplvl,
    f['month2_emplvl'] AS month2_emplvl, f['month3_emplvl'] AS month3_emplvl,
    f['total_qtrly_wages'] AS total_qtrly_wages, f['taxable_qtrly_wages'] AS taxable_qtrly_wages,
    f['qtrly_contributions'] AS qtrly_contributions, f['avg_wkly_wage'] AS avg_wkly_wage,
    f['lq_disclosure_code'] AS lq_disclosure_code, f['lq_qtrly_estabs'] AS lq_qtrly_estabs,
    f['lq_month1_emplvl'] AS lq_month1_emplvl, f['lq_month2_emplvl'] AS lq_month2_emplvl,
    f['lq_month3_emplvl'] AS lq_month3_emplvl, f['lq_total_qtrly_wages'] AS lq_total_qtrly_wages,
    f['lq_taxable_qtrly_wages'] AS lq_taxable_qtrly_wages, f['lq_qtrly_contributions'] AS lq_qtrly_contributions,
    f['lq_avg_wkly_wage'] AS lq_avg_wkly_wage, f['oty_disclosure_code'] AS oty_disclosure_code,
    f['oty_qtrly_estabs_chg'] AS oty_qtrly_estabs_chg, f['oty_qtrly_estabs_pct_chg'] AS oty_qtrly_estabs_pct_chg,
    f['oty_month1_emplvl_chg'] AS oty_month1_emplvl_chg, f['oty_month1_emplvl_pct_chg'] AS oty_month1_emplvl_pct_chg,
    f['oty_month2_emplvl_chg'] AS oty_month2_emplvl_chg, f['oty_month2_emplvl_pct_chg'] AS oty_month2_emplvl_pct_chg,
    f['oty_month3_emplvl_chg'] AS oty_month3_emplvl_chg, f['oty_month3_emplvl_pct_chg'] AS oty_month3_emplvl_pct_chg,
    f['oty_total_qtrly_wages_chg'] AS oty_total_qtrly_wages_chg,
    f['oty_total_qtrly_wages_pct_chg'] AS oty_total_qtrly_wages_pct_chg,
    f['oty_taxable_qtrly_wages_chg'] AS oty_taxable_qtrly_wages_chg,
    f['oty_taxable_qtrly_wages_pct_chg'] AS oty_taxable_qtrly_wages_pct_chg,
    f['oty_qtrly_contributions_chg'] AS oty_qtrly_contributions_chg,
    f['oty_qtrly_contributions_pct_chg'] AS oty_qtrly_contributions_pct_chg,
    f['oty_avg_wkly_wage_chg'] AS oty_avg_wkly_wage_chg, f['oty_avg_wkly_wage_pct_chg'] AS oty_avg_wkly_wage_pct_chg
FROM named
WHERE own_code = '5' AND size_code = '0' AND regexp_full_match(area_fips, '[0-9]{5}') AND area_fips NOT LIKE '%000'
