"""Population, temperature and bike-share statistics per city and state, built on Spark."""

__version__ = "0.1.0"
