"""ferroflow: Spark jobs that turn analysts' steel-forecast workbooks into forecast tables."""

__version__ = "0.1.0"
