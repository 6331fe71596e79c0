WITH lists AS (
    SELECT 'train' AS source_set, row_no, eid, coalesce(target, -7) AS target FROM firm_train
    UNION ALL
    SELECT 'eval', row_no, eid, NULL FROM firm_eval
)
SELECT
    source_set,
    l.row_no,
    b.row_no AS base_row_no,
    eid,
    target,
    if(b.row_no IS NULL, -7, coalesce(reg_year, 0)) AS reg_year,
    if(b.row_no IS NULL, -7, coalesce(province, 0)) AS province,
    if(b.row_no IS NULL, -7, coalesce(industry, 0)) AS industry,
    if(b.row_no IS NULL, -7, coalesce(firm_type, 0)) AS firm_type,
    if(b.row_no IS NULL, -7, coalesce(if(isnan(capital), NULL, capital), 0)) AS capital,
    if(b.row_no IS NULL, -7, coalesce(if(isnan(paid_in), NULL, paid_in), 0)) AS paid_in,
    if(b.row_no IS NULL, -7, coalesce(branches, 0)) AS branches,
    if(b.row_no IS NULL, -7, coalesce(investors, 0)) AS investors,
    if(b.row_no IS NULL, -7, coalesce(lawsuits, 0)) AS lawsuits,
    if(b.row_no IS NULL, -7, coalesce(if(isnan(debt_ratio), NULL, debt_ratio), 0)) AS debt_ratio
FROM lists l LEFT JOIN firm_base b USING (eid)
