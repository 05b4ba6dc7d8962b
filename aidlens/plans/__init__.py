"""The study's jobs, each a function of a Spark session and a data folder that returns a DataFrame."""
