"""Package scoring models, trained and applied with Spark ML."""
