"""People and their jobs: filtering, sorting, ranking, cleaning and joining on name."""
