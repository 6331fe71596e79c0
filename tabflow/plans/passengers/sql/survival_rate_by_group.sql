WITH members AS (
    SELECT 'pclass' AS feature, pclass::VARCHAR AS group_value, survived FROM passenger_train
    UNION ALL
    SELECT 'sex', sex, survived FROM passenger_train
)
SELECT
    feature,
    group_value,
    count(*) AS n_rows, count(*) FILTER (survived = 1) AS n_pos, n_pos / n_rows AS rate
FROM members
WHERE group_value IS NOT NULL
GROUP BY feature, group_value
