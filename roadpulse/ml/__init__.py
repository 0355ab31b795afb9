"""Feature preparation and congestion classifiers on MLlib."""
