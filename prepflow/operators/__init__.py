"""DataFrame operators: relational, statistics, cleaning, scaling, encoding and models."""
