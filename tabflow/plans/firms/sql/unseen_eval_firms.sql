SELECT row_no, eid FROM firm_eval WHERE eid NOT IN (SELECT eid FROM firm_train)
