"""Ready-made jobs: each reads the tables of a data folder and returns (or writes) a result."""
