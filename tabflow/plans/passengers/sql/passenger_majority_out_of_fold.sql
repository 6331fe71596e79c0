WITH train AS (
    SELECT *, (ntile(5) OVER (ORDER BY passengerid) - 1)::INTEGER AS fold FROM passenger_train
),
votes AS (
    SELECT model, pclass, sex, (2 * sum(survived) > count(*))::INTEGER AS vote
    FROM train JOIN range(5) models (model) ON fold <> model
    GROUP BY model, pclass, sex
)
SELECT 'train' AS source_set, passengerid, fold, coalesce(vote, 0)::DOUBLE AS prediction
FROM train t LEFT JOIN votes v ON v.model = t.fold AND v.pclass = t.pclass AND v.sex = t.sex
UNION ALL
SELECT 'test', passengerid, NULL, coalesce(sum(vote), 0) / 5
FROM passenger_test LEFT JOIN votes USING (pclass, sex)
GROUP BY passengerid
