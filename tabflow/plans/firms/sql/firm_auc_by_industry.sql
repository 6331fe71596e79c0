WITH scored AS (
    SELECT industry, debt_ratio, target
    FROM firm_train JOIN firm_base b USING (eid)
    WHERE b.row_no IN (SELECT min(row_no) FROM firm_base GROUP BY eid)
        AND target IN (0, 1) AND industry IS NOT NULL AND NOT isnan(debt_ratio)
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY industry ORDER BY debt_ratio)
            + (count(*) OVER (PARTITION BY industry, debt_ratio) - 1) / 2 AS midrank
    FROM scored
),
sums AS (
    SELECT
        industry,
        count(*) FILTER (target = 1) AS n_pos,
        count(*) FILTER (target = 0) AS n_neg,
        (sum(midrank * target) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM ranked
    GROUP BY industry
)
SELECT * FROM sums
