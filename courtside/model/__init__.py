"""Feature preparation, training, evaluation and scoring on Spark and MLlib."""
