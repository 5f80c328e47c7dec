"""Property tests of the table-change operators against a plain Python model."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pitwall.operators.storage import read_stored, upsert, upsert_latest
from pitwall.session import new_work_dir

SCHEMA = "k BIGINT, p BIGINT, v STRING, day STRING"

# Made-up batches for the tests: keys 0-19 in partitions k div 5, values from a small alphabet.
batch = st.dictionaries(st.integers(0, 19), st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=8)
PROPERTY = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(values: dict, day: str) -> list:
    return [(k, k // 5, v, day) for k, v in values.items()]


@PROPERTY
@given(st.lists(batch, min_size=1, max_size=3))
def test_upserts_in_order_equal_a_dict(spark, batches):
    path = new_work_dir(spark, "prop")
    model = {}
    for i, values in enumerate(batches):
        day = f"2024-01-0{i + 1}"
        upsert(spark, spark.createDataFrame(_rows(values, day), SCHEMA), path, ["k"], "p")
        model.update({k: (v, day) for k, v in values.items()})
    got = {r.k: (r.v, r.day) for r in read_stored(spark, path).collect()}
    assert got == model


@PROPERTY
@given(st.lists(batch, min_size=2, max_size=3), st.randoms())
def test_newest_wins_upserts_ignore_arrival_order(spark, batches, rnd):
    dated = [(f"2024-01-0{i + 1}", values) for i, values in enumerate(batches)]
    shuffled = dated[:]
    rnd.shuffle(shuffled)
    path = new_work_dir(spark, "prop")
    for day, values in shuffled + shuffled[:1]:
        upsert_latest(spark, spark.createDataFrame(_rows(values, day), SCHEMA), path, ["k"], "p", "day")
    model = {}
    for day, values in dated:
        model.update({k: (v, day) for k, v in values.items()})
    assert {r.k: (r.v, r.day) for r in read_stored(spark, path).collect()} == model
