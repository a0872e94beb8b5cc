"""Statistical and graph models of suppliers: ratings, networks, segments, predictions and outliers."""
