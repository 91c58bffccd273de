import pytest


@pytest.fixture(autouse=True)
def few_tasks(request):
    """Use three shuffle partitions: enough to split small inputs, with less task startup overhead than eight."""
    if "spark" not in request.fixturenames:
        yield
        return
    conf = request.getfixturevalue("spark").conf
    original_partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", "3")
    yield
    conf.set("spark.sql.shuffle.partitions", original_partitions)
