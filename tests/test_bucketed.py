"""Tables stay whole when a write is stopped at any of its steps."""

import os

import pytest

from tallyloom.operators import bucketed
from tallyloom.plans import upserts

SCHEMA = "k string, v long"


def rows(spark, out_dir):
    return sorted(map(tuple, bucketed.read_buckets(spark, out_dir, SCHEMA).collect()))


def table(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


class Stopped(Exception):
    """Stands for a job that is ended from outside."""


@pytest.mark.parametrize("step", ["before the data", "after the data"])
def test_a_stopped_write_changes_nothing(spark, out_dir, monkeypatch, step):
    def change():
        changes = table(spark, a=10, d=4)
        bucketed.replace_rows(spark, out_dir, SCHEMA, "k", changes.select("k"), changes)

    def stop(*args):
        raise Stopped

    def stopped(action):
        with monkeypatch.context() as patch:
            if step == "before the data":
                patch.setattr(bucketed, "_log", stop)
            else:
                # The data is written by then; making the log row fails.
                patch.setattr(type(spark), "createDataFrame", stop)
            with pytest.raises(Stopped):
                action()

    first = table(spark, a=1, b=2, c=3)
    stopped(lambda: bucketed.write_buckets(first, out_dir, "k"))
    assert rows(spark, out_dir) == []
    bucketed.write_buckets(first, out_dir, "k")
    stopped(change)
    assert rows(spark, out_dir) == [("a", 1), ("b", 2), ("c", 3)]
    for _ in range(2):
        change()
        assert rows(spark, out_dir) == [("a", 10), ("b", 2), ("c", 3), ("d", 4)]


def test_emptied_buckets_and_whole_replacement(spark, out_dir):
    bucketed.write_buckets(table(spark, a=1, b=2), out_dir, "k")
    bucketed.replace_rows(spark, out_dir, SCHEMA, "k", table(spark, a=0).select("k"), table(spark, a=0).limit(0))
    assert rows(spark, out_dir) == [("b", 2)]
    files = set(bucketed.read_buckets(spark, out_dir, SCHEMA).inputFiles())
    bucketed.replace_rows(spark, out_dir, SCHEMA, "k", table(spark, a=0).select("k"), table(spark, a=5))
    assert rows(spark, out_dir) == [("a", 5), ("b", 2)] and files < set(bucketed.read_buckets(spark, out_dir, SCHEMA).inputFiles())
    bucketed.write_buckets(table(spark, z=9), out_dir, "k")
    assert rows(spark, out_dir) == [("z", 9)]


def test_merchant_map_after_a_stopped_first_write(spark, out_dir):
    rules = spark.createDataFrame([(1, "[0-9]+", "", None)], "rule_seq int, pattern string, replacement string, note string")
    texts = spark.createDataFrame([("CAFE 1",), ("BAR",)], "description string")
    upserts.kept_merchant_map(spark, texts.limit(0), rules, out_dir)
    chain = upserts.md5(repr([("[0-9]+", "")]).encode()).hexdigest()[:16]
    # What a write leaves that was stopped before it ended.
    os.makedirs(f"{out_dir}/rules-{chain}/_temporary/0")
    for _ in range(2):
        found = upserts.kept_merchant_map(spark, texts, rules, out_dir)
        assert sorted(map(tuple, found.collect())) == [("BAR", "BAR"), ("CAFE 1", "CAFE ")]
