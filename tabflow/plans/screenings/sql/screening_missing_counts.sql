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
)
SELECT
    source_set,
    record_id,
    gaps[1] AS miss_0,
    gaps[2] AS miss_1,
    gaps[3] AS miss_2,
    gaps[4] AS miss_3,
    gaps[5] AS miss_4,
    gaps[6] AS miss_5,
    gaps[7] AS miss_6,
    gaps[8] AS miss_7,
    gaps[9] AS miss_8,
    gaps[10] AS miss_9
FROM counted
