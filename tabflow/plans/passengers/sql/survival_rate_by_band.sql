WITH derived AS (
    SELECT
        survived,
        if(isnan(fare), NULL, (fare > 7.91)::INTEGER + (fare > 14.454)::INTEGER + (fare > 31)::INTEGER)
            AS fare_band,
        if(NOT isnan(age), len([edge FOR edge IN [16, 32, 48, 64] IF edge < trunc(age)])::INTEGER, NULL)
            AS age_band,
        sibsp + parch + 1 AS family_size,
        (sibsp + parch = 0)::INTEGER AS is_alone
    FROM passenger_train
)
SELECT feature, band, count(*) AS n_rows, count(*) FILTER (survived = 1) AS n_pos, n_pos / n_rows AS rate
FROM derived UNPIVOT (band FOR feature IN (fare_band, age_band, family_size, is_alone))
GROUP BY feature, band
