SELECT class, count(*) AS class_size FROM typings GROUP BY class
