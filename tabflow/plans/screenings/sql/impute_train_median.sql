WITH records AS (
    SELECT 'train' AS source_set, * FROM screening_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM screening_test
),
medians AS (
    SELECT median(if(isnan(COLUMNS(*)), NULL, COLUMNS(*)))
    FROM (SELECT * EXCLUDE (record_id, label) FROM screening_train)
)
SELECT
    source_set,
    record_id,
    if(NOT isnan(snp1), snp1, (SELECT snp1 FROM medians)) AS snp1,
    if(NOT isnan(snp2), snp2, (SELECT snp2 FROM medians)) AS snp2,
    if(NOT isnan(snp3), snp3, (SELECT snp3 FROM medians)) AS snp3,
    if(NOT isnan(snp21), snp21, (SELECT snp21 FROM medians)) AS snp21,
    if(NOT isnan(snp22), snp22, (SELECT snp22 FROM medians)) AS snp22,
    if(NOT isnan(snp23), snp23, (SELECT snp23 FROM medians)) AS snp23,
    if(NOT isnan(snp54), snp54, (SELECT snp54 FROM medians)) AS snp54,
    if(NOT isnan(snp55), snp55, (SELECT snp55 FROM medians)) AS snp55,
    if(NOT isnan(aceid), aceid, (SELECT aceid FROM medians)) AS aceid,
    if(NOT isnan(dmjiazushi), dmjiazushi, (SELECT dmjiazushi FROM medians)) AS dmjiazushi,
    if(NOT isnan(nianling), nianling, (SELECT nianling FROM medians)) AS nianling,
    if(NOT isnan(yunci), yunci, (SELECT yunci FROM medians)) AS yunci,
    if(NOT isnan(shengao), shengao, (SELECT shengao FROM medians)) AS shengao,
    if(NOT isnan(yunqianbmi), yunqianbmi, (SELECT yunqianbmi FROM medians)) AS yunqianbmi,
    if(NOT isnan(shousuoya), shousuoya, (SELECT shousuoya FROM medians)) AS shousuoya,
    if(NOT isnan(shuzhangya), shuzhangya, (SELECT shuzhangya FROM medians)) AS shuzhangya,
    if(NOT isnan(tangshaiyunzhou), tangshaiyunzhou, (SELECT tangshaiyunzhou FROM medians)) AS tangshaiyunzhou,
    if(NOT isnan(kongfuxuetang), kongfuxuetang, (SELECT kongfuxuetang FROM medians)) AS kongfuxuetang,
    if(NOT isnan(ast), ast, (SELECT ast FROM medians)) AS ast,
    if(NOT isnan(tg), tg, (SELECT tg FROM medians)) AS tg
FROM records
