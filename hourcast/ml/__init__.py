"""Design matrices, Spark ML fits, scoring and model summaries."""
