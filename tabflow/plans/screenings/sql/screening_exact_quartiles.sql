WITH cells AS (
    SELECT measure, if(isnan(raw), NULL, raw) AS value
    FROM screening_train UNPIVOT INCLUDE NULLS (raw FOR measure IN (
        snp1, snp2, snp3, snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi, nianling, yunci,
        shengao, yunqianbmi, shousuoya, shuzhangya, tangshaiyunzhou, kongfuxuetang, ast, tg
    ))
)
SELECT
    measure,
    count(value) AS n_values,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75
FROM cells
GROUP BY measure
