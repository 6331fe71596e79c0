WITH ages AS (
    SELECT *, min(age) OVER () AS lo, max(age) OVER () AS hi
    FROM (SELECT passengerid, trunc(if(isnan(age), NULL, age))::INTEGER AS age FROM passenger_train)
),
binned AS (
    SELECT
        *,
        if(age IS NULL, NULL, len([i FOR i IN [1, 2, 3, 4] IF lo + i * (hi - lo) / 5 < age]))::INTEGER
            AS age_bin
    FROM ages
)
SELECT
    passengerid,
    age,
    age_bin,
    lo + age_bin * (hi - lo) / 5 AS lower_edge,
    lo + (age_bin + 1) * (hi - lo) / 5 AS upper_edge
FROM binned
