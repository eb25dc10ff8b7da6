"""Secret scanning with patterns and character Markov models, using only Spark SQL functions."""
