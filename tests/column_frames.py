"""Small DataFrames for tests of column expressions."""


def values(spark, items, col_type="string"):
    """A one-column DataFrame 'x' holding ``items``."""
    return spark.createDataFrame([(v,) for v in items], f"x {col_type}")
