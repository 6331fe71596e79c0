WITH filled AS (
    SELECT passengerid, coalesce(given, median(given) OVER ()) AS fare
    FROM (SELECT passengerid, if(isnan(fare), NULL, fare) AS given FROM passenger_train)
),
binned AS (
    SELECT *, (fare > edges[2])::INTEGER + (fare > edges[3])::INTEGER + (fare > edges[4])::INTEGER AS fare_bin
    FROM (SELECT *, quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges FROM filled)
)
SELECT passengerid, fare, fare_bin, edges[fare_bin + 1] AS lower_edge, edges[fare_bin + 2] AS upper_edge
FROM binned
