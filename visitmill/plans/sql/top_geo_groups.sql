SELECT * FROM busiest_places
