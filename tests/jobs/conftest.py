import pytest

from tests.events import EventLogReader

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.fixture(autouse=True)
def scalable_plans(spark):
    """Fail if any query, final or intermediate, uses a Cartesian product, nested loop join or row-wise Python UDF."""
    events = EventLogReader(spark)
    yield
    assert not UNSCALABLE_OPERATORS & {
        name for plan in events.operators() for name in plan
    }
