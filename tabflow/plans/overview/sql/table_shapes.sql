SELECT
    'firm_train' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE firm_train))::INTEGER AS n_columns
FROM firm_train
UNION ALL
SELECT
    'firm_eval' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE firm_eval))::INTEGER AS n_columns
FROM firm_eval
UNION ALL
SELECT
    'firm_base' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE firm_base))::INTEGER AS n_columns
FROM firm_base
UNION ALL
SELECT
    'passenger_train' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE passenger_train))::INTEGER AS n_columns
FROM passenger_train
UNION ALL
SELECT
    'passenger_test' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE passenger_test))::INTEGER AS n_columns
FROM passenger_test
UNION ALL
SELECT
    'screening_train' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE screening_train))::INTEGER AS n_columns
FROM screening_train
UNION ALL
SELECT
    'screening_test' AS table_name,
    count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE screening_test))::INTEGER AS n_columns
FROM screening_test
