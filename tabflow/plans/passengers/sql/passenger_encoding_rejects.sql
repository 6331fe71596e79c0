WITH passengers AS (
    SELECT 'train' AS source_set, * FROM passenger_train
    UNION ALL BY NAME
    SELECT 'test' AS source_set, * FROM passenger_test
)
SELECT source_set, passengerid, 'sex' AS column_name, sex AS bad_value
FROM passengers
WHERE sex NOT IN ('female', 'male')
UNION ALL
SELECT source_set, passengerid, 'embarked', embarked
FROM passengers
WHERE embarked NOT IN ('S', 'C', 'Q')
