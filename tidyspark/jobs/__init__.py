"""Ready-made jobs that take (spark, folder of tables) and return a DataFrame."""
