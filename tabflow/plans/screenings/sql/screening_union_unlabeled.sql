WITH records AS (
    SELECT 'train' AS source_set, * FROM screening_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM screening_test
)
SELECT
    source_set,
    record_id,
    if(isnan(snp1), NULL, snp1) AS snp1,
    if(isnan(snp2), NULL, snp2) AS snp2,
    if(isnan(snp3), NULL, snp3) AS snp3,
    if(isnan(snp21), NULL, snp21) AS snp21,
    if(isnan(snp22), NULL, snp22) AS snp22,
    if(isnan(snp23), NULL, snp23) AS snp23,
    if(isnan(snp54), NULL, snp54) AS snp54,
    if(isnan(snp55), NULL, snp55) AS snp55,
    if(isnan(aceid), NULL, aceid) AS aceid,
    if(isnan(dmjiazushi), NULL, dmjiazushi) AS dmjiazushi,
    if(isnan(nianling), NULL, nianling) AS nianling,
    if(isnan(yunci), NULL, yunci) AS yunci,
    if(isnan(shengao), NULL, shengao) AS shengao,
    if(isnan(yunqianbmi), NULL, yunqianbmi) AS yunqianbmi,
    if(isnan(shousuoya), NULL, shousuoya) AS shousuoya,
    if(isnan(shuzhangya), NULL, shuzhangya) AS shuzhangya,
    if(isnan(tangshaiyunzhou), NULL, tangshaiyunzhou) AS tangshaiyunzhou,
    if(isnan(kongfuxuetang), NULL, kongfuxuetang) AS kongfuxuetang,
    if(isnan(ast), NULL, ast) AS ast,
    if(isnan(tg), NULL, tg) AS tg,
    coalesce(label, -1) AS label
FROM records
