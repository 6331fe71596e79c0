WITH cells AS (
    SELECT label, measure, if(isnan(raw), NULL, raw) AS value
    FROM screening_train UNPIVOT INCLUDE NULLS (raw FOR measure IN (
        snp1, snp2, snp3, snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi, nianling, yunci,
        shengao, yunqianbmi, shousuoya, shuzhangya, tangshaiyunzhou, kongfuxuetang, ast, tg
    ))
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY measure ORDER BY value)
            + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS midrank
    FROM cells
    WHERE value IS NOT NULL
),
sums AS (
    SELECT
        measure,
        count(*) FILTER (label = 1) AS n_pos,
        count(*) FILTER (label = 0) AS n_neg,
        (sum(midrank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM ranked
    GROUP BY measure
)
SELECT measure, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT DISTINCT measure FROM cells) LEFT JOIN sums USING (measure)
