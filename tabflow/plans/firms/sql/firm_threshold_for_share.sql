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
),
steps AS (
    SELECT
        pct::INTEGER AS threshold_pct,
        (SELECT count(*) FROM scores WHERE score > pct / 100) AS n_flagged,
        (SELECT count(*) FROM scores) AS n_firms,
        (SELECT sum(target) FROM training) AS n_pos,
        (SELECT count(*) FROM training) AS n_rows
    FROM range(101) percents (pct)
)
SELECT
    threshold_pct,
    n_flagged,
    n_flagged / nullif(n_firms, 0) AS flagged_share,
    n_pos / nullif(n_rows, 0) AS train_share,
    row_number() OVER (ORDER BY abs(n_flagged * n_rows - n_firms * n_pos), threshold_pct) = 1 AS chosen
FROM steps
