-- The census files of the load folder, typed by position.
-- uses: load_folder_fields
SELECT
    f[1].text AS source_file_name, f[2].text AS source_url, f[3].moment AS loaded_at, f[4].text AS area_fips,
    f[5].text AS own_code, f[6].text AS industry_code, f[7].text AS agglvl_code, f[8].text AS size_code,
    try_cast(f[9].whole AS INT) AS year, try_cast(f[10].whole AS INT) AS qtr, f[11].text AS disclosure_code,
    f[12].text AS area_title, f[13].text AS own_title, f[14].text AS industry_title, f[15].text AS agglvl_title,
    f[16].text AS size_title, f[17].whole AS qtrly_estabs, f[18].whole AS month1_emplvl, f[19].whole AS month2_emplvl,
    f[20].whole AS month3_emplvl, f[21].whole AS total_qtrly_wages, f[22].whole AS taxable_qtrly_wages,
    f[23].whole AS qtrly_contributions, f[24].whole AS avg_wkly_wage, f[25].text AS lq_disclosure_code,
    f[26].real AS lq_qtrly_estabs, f[27].real AS lq_month1_emplvl, f[28].real AS lq_month2_emplvl,
    f[29].real AS lq_month3_emplvl, f[30].real AS lq_total_qtrly_wages, f[31].real AS lq_taxable_qtrly_wages,
    f[32].real AS lq_qtrly_contributions, f[33].real AS lq_avg_wkly_wage, f[34].text AS oty_disclosure_code,
    f[35].whole AS oty_qtrly_estabs_chg, f[36].real AS oty_qtrly_estabs_pct_chg, f[37].whole AS oty_month1_emplvl_chg,
    f[38].real AS oty_month1_emplvl_pct_chg, f[39].whole AS oty_month2_emplvl_chg,
    f[40].real AS oty_month2_emplvl_pct_chg, f[41].whole AS oty_month3_emplvl_chg,
    f[42].real AS oty_month3_emplvl_pct_chg, f[43].whole AS oty_total_qtrly_wages_chg,
    f[44].real AS oty_total_qtrly_wages_pct_chg, f[45].whole AS oty_taxable_qtrly_wages_chg,
    f[46].real AS oty_taxable_qtrly_wages_pct_chg, f[47].whole AS oty_qtrly_contributions_chg,
    f[48].real AS oty_qtrly_contributions_pct_chg, f[49].whole AS oty_avg_wkly_wage_chg,
    f[50].real AS oty_avg_wkly_wage_pct_chg
FROM load_folder_fields
WHERE NOT is_loan
