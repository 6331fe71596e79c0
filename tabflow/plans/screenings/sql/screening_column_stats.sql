WITH records AS (
    SELECT 'train' AS source_set, * FROM screening_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM screening_test
),
cells AS (
    SELECT source_set, measure, if(isnan(raw), NULL, raw) AS value
    FROM records UNPIVOT INCLUDE NULLS (raw FOR measure IN (
        snp1, snp2, snp3, snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi, nianling, yunci,
        shengao, yunqianbmi, shousuoya, shuzhangya, tangshaiyunzhou, kongfuxuetang, ast, tg
    ))
)
SELECT
    source_set,
    measure,
    count(value) AS n_values,
    count(*) - count(value) AS n_missing,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value
FROM cells
GROUP BY source_set, measure
