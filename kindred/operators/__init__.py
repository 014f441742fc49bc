"""DataFrame operators: features, Ward clustering, cluster quality, assignment, ratings, prediction."""
