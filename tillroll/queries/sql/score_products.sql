SELECT * FROM {{scores}} WHERE client IN (SELECT client FROM run_requests)
