"""Topic, popularity and link prediction models, each evaluated on held-out data."""
