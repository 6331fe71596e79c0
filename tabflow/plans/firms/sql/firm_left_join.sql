SELECT
    t.row_no AS row_no_x,
    eid,
    target,
    b.row_no AS row_no_y,
    reg_year,
    province,
    industry,
    firm_type,
    if(isnan(capital), NULL, capital) AS capital,
    if(isnan(paid_in), NULL, paid_in) AS paid_in,
    branches,
    investors,
    lawsuits,
    if(isnan(debt_ratio), NULL, debt_ratio) AS debt_ratio
FROM firm_train t LEFT JOIN firm_base b USING (eid)
