WITH industries AS (
    SELECT eid, arg_min(coalesce(industry, 0), row_no) AS industry FROM firm_base GROUP BY eid
),
training AS (
    SELECT coalesce(industry, -7) AS industry, target
    FROM firm_train LEFT JOIN industries USING (eid)
    WHERE target IN (0, 1)
),
rates AS (
    SELECT industry, sum(target) / count(*) AS rate FROM training GROUP BY industry
),
scores AS (
    SELECT eid, coalesce(rate, (SELECT sum(target) / count(*) FROM training)) AS score
    FROM (SELECT DISTINCT eid FROM firm_eval)
    LEFT JOIN industries i USING (eid)
    LEFT JOIN rates r ON r.industry = coalesce(i.industry, -7)
)
SELECT eid, if(prob > 0.26, 1, 0) AS fortarget, prob
FROM (SELECT eid, round_even(score * 1e8, 0) / 1e8 AS prob FROM scores)
