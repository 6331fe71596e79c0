WITH passengers AS (
    SELECT 'train' AS source_set, * FROM passenger_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM passenger_test
)
SELECT
    source_set,
    passengerid,
    regexp_extract(name, ' ([A-Za-z]+)\.', 1) AS raw_title,
    CASE
        WHEN raw_title IN (
            'Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona'
        ) THEN 'Rare'
        WHEN raw_title IN ('Mlle', 'Ms') THEN 'Miss'
        WHEN raw_title = 'Mme' THEN 'Mrs'
        ELSE raw_title
    END AS title,
    coalesce(list_position(['Mr', 'Miss', 'Mrs', 'Master', 'Rare'], title), 0) AS title_code
FROM passengers
