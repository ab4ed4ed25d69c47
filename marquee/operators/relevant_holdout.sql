SELECT * FROM relevant
