WITH records AS (
    SELECT 'train' AS source_set, * FROM screening_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM screening_test
),
counted AS (
    SELECT *, [len([x FOR x IN members IF x IS NULL OR isnan(x)])::INTEGER FOR members IN [
        [snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi],
        [snp22, snp23, snp54, snp55, aceid, dmjiazushi],
        [dmjiazushi, shousuoya, shuzhangya, tangshaiyunzhou],
        [dmjiazushi, shuzhangya, tangshaiyunzhou],
        [dmjiazushi, shousuoya, shuzhangya],
        [dmjiazushi, ast],
        [snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi, shousuoya, shuzhangya, tangshaiyunzhou, ast],
        [snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi],
        [snp21, snp22, snp23, snp55, aceid, dmjiazushi],
        [snp21, snp22, snp23, aceid, dmjiazushi]
    ]] AS gaps
    FROM records
),
vectors AS (
    SELECT *, [coalesce(if(isnan(x), NULL, x), -999) FOR x IN [
        snp1, snp2, snp3, snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi, nianling, yunci,
        shengao, yunqianbmi, shousuoya, shuzhangya, tangshaiyunzhou, kongfuxuetang, ast, tg
    ]] || gaps::DOUBLE[] AS features
    FROM counted
)
SELECT source_set, record_id, coalesce(label, -1) AS label, features FROM vectors
