SELECT * FROM {{lines}} WHERE purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30'
