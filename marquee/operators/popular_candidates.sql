SELECT * FROM popular
