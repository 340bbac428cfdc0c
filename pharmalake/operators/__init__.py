"""DataFrame operators shared by the models, designed to preserve parallelism under key skew."""
