"""Column expressions for amounts, time and JSON, using only built-in Spark functions."""

from pyspark.sql import Column

ColumnOrName = Column | str
