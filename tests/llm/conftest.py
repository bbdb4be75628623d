import pytest

from pointframe.plans import joins


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used for tables too large to broadcast."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "estimated_bytes", lambda _: 2**62)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
