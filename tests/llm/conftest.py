import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Makes a DataFrame of a few rows in two partitions."""

    def make(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(2) if rows else spark.createDataFrame([], schema)

    return make
