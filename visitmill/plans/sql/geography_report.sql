SELECT * EXCLUDE (n_recorded) FROM busiest_places
