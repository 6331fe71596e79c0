WITH records AS (
    SELECT 'train' AS source_set, *, (ntile(5) OVER (ORDER BY record_id) - 1)::INTEGER AS fold
    FROM screening_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM screening_test
),
cells AS (
    SELECT source_set, record_id, fold, label, genotype, if(isnan(raw), NULL, raw) AS value
    FROM records UNPIVOT INCLUDE NULLS (raw FOR genotype IN (
        snp1, snp2, snp3, snp21, snp22, snp23, snp54, snp55, aceid
    ))
),
counts AS (
    SELECT genotype, value, fold, count(*) AS n, sum(label) AS s
    FROM cells
    WHERE source_set = 'train'
    GROUP BY genotype, value, fold
),
priors AS (
    SELECT f.fold, sum(s) / sum(n) AS prior
    FROM (SELECT DISTINCT fold FROM records) f JOIN counts e ON e.fold IS DISTINCT FROM f.fold
    GROUP BY f.fold
),
rates AS (
    SELECT
        source_set,
        record_id,
        c.fold,
        c.genotype,
        (coalesce(sum(s), 0) + 20 * prior) / (coalesce(sum(n), 0) + 20) AS rate
    FROM cells c
    LEFT JOIN priors p ON p.fold IS NOT DISTINCT FROM c.fold
    LEFT JOIN counts e
        ON e.genotype = c.genotype AND e.value IS NOT DISTINCT FROM c.value AND e.fold IS DISTINCT FROM c.fold
    GROUP BY source_set, record_id, c.fold, c.genotype, prior
)
SELECT
    source_set,
    record_id,
    fold,
    max(rate) FILTER (genotype = 'snp1') AS snp1_rate,
    max(rate) FILTER (genotype = 'snp2') AS snp2_rate,
    max(rate) FILTER (genotype = 'snp3') AS snp3_rate,
    max(rate) FILTER (genotype = 'snp21') AS snp21_rate,
    max(rate) FILTER (genotype = 'snp22') AS snp22_rate,
    max(rate) FILTER (genotype = 'snp23') AS snp23_rate,
    max(rate) FILTER (genotype = 'snp54') AS snp54_rate,
    max(rate) FILTER (genotype = 'snp55') AS snp55_rate,
    max(rate) FILTER (genotype = 'aceid') AS aceid_rate
FROM rates
GROUP BY source_set, record_id, fold
