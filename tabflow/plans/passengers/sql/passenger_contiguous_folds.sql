SELECT passengerid, (ntile(5) OVER (ORDER BY passengerid) - 1)::INTEGER AS fold FROM passenger_train
