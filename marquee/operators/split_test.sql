SELECT * FROM test
