SELECT * FROM true_places
