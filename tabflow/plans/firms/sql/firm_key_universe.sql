SELECT
    (SELECT count(DISTINCT eid) FROM firm_train) AS n_train,
    (SELECT count(DISTINCT eid) FROM firm_eval) AS n_eval,
    (SELECT count(*) FROM (SELECT eid FROM firm_train INTERSECT SELECT eid FROM firm_eval)) AS n_both,
    (SELECT count(*) FROM (SELECT eid FROM firm_train UNION SELECT eid FROM firm_eval)) AS n_all
