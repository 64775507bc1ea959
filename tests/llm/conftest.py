import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use enough partitions to split every group, but few enough to keep small jobs fast."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
