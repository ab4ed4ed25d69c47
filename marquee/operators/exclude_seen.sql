SELECT * FROM unseen
