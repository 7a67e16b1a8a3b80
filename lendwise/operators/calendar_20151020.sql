-- Business months of run date 2015-10-20, newest first, with their day counts.
SELECT * FROM (VALUES
    (0, DATE '2015-10-01', 20), (1, DATE '2015-09-01', 30), (2, DATE '2015-08-01', 31), (3, DATE '2015-07-01', 31),
    (4, DATE '2015-06-01', 30), (5, DATE '2015-05-01', 31), (6, DATE '2015-04-01', 30), (7, DATE '2015-03-01', 31),
    (8, DATE '2015-01-01', 31), (9, DATE '2014-12-01', 31), (10, DATE '2014-11-01', 30), (11, DATE '2014-10-01', 31)
) AS c(month_lag, month, days)
