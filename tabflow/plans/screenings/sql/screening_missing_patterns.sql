WITH flagged AS (
    SELECT label, [(x IS NULL OR isnan(x))::INTEGER FOR x IN [
        snp1, snp2, snp3, snp21, snp22, snp23, snp54, snp55, aceid, dmjiazushi, nianling, yunci,
        shengao, yunqianbmi, shousuoya, shuzhangya, tangshaiyunzhou, kongfuxuetang, ast, tg
    ]] AS gaps
    FROM screening_train
)
SELECT
    array_to_string(gaps, '') AS missing_pattern,
    list_sum(gaps)::INTEGER AS n_missing,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_pos,
    n_pos / n_rows AS rate
FROM flagged
GROUP BY gaps
