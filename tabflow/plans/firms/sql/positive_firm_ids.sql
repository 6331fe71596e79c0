SELECT DISTINCT eid FROM firm_train WHERE target = 1
