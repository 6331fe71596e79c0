SELECT
    row_no,
    eid,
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
FROM firm_base
ORDER BY row_no
LIMIT 5
