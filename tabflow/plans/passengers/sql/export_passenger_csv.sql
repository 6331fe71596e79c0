SELECT
    passengerid,
    survived,
    nullif(name, '') AS name,
    nullif(ticket, '') AS ticket,
    if(isnan(age), NULL, age) AS age,
    if(isnan(fare), NULL, fare) AS fare
FROM passenger_train
