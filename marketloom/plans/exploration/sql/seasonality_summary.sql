-- Quarterly growth per industry and quarter of the year.
-- uses: prototype_growth_metrics
SELECT qcew_industry_code, quarter, count(*) AS row_count, avg(x) AS mean_estabs_qoq, stddev_samp(x) AS std_estabs_qoq,
    quantile_cont(x, 0.25) AS p25_estabs_qoq, median(x) AS median_estabs_qoq,
    quantile_cont(x, 0.75) AS p75_estabs_qoq, quantile_cont(x, 0.90) AS p90_estabs_qoq,
    median(employment_qoq_pct_chg) AS median_employment_qoq, median(wages_qoq_pct_chg) AS median_wages_qoq,
    avg(if(x <> 0, 100, 0)) AS pct_nonzero_estabs_qoq
FROM (SELECT *, estabs_qoq_pct_chg AS x FROM prototype_growth_metrics)
GROUP BY ALL
