SELECT * FROM train
