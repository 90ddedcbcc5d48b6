"""Reading of JSON-lines usage traces. All lines are made up."""

import datetime
import json

from pyspark.sql import functions as F

from hourwise import jobs
from hourwise.functions.json import whole_object
from hourwise.sources.usage_trace import read_usage_trace


def test_only_whole_objects_are_read(spark):
    good = ['{"a":1,"b":{"c":2}}', ' {"a": "1"} \r', "{}", '{"a":null}', '{"A":7}']
    bad = ["", " ", "{", '{"a":1', '{"a":1}x', '{"a":1}{"b":2}', '{"a":1},{"a":2}', '[{"a":1}]', '"a"', "5", "null", "true",
           "{'a':1}", '{"a":NaN}', '{"b":{"a":1}', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.o for r in df.select("t", whole_object(F.col("t"), "a string").alias("o")).collect()}
    assert [got[t] and got[t].a for t in good] == ["1", "1", None, None, None]
    assert all(got[t] is not None for t in good) and all(got[t] is None for t in bad)


def sample(i, minute, usage=None, series="s/a", **more):
    return json.dumps({"sample_id": i, "series_id": series, "start_time": f"2024-01-02T03:{minute:02d}:00Z",
                       **({} if usage is None else {"average_usage": usage}), **more})


def test_trace_becomes_hourly_usage_and_damaged_lines_stay_as_they_are(spark, tmp_path):
    damaged = [sample(7, 1, {"cpus": 0.9, "memory": 0.9})[:60], '{"sample_id": 8} trailing', "", "é\t\\\"", "[1]"]
    lines = [sample(1, 0, {"cpus": 0.5, "memory": 0.25}), sample(2, 59, {"cpus": 0.25, "memory": None}, cpu_usage="0.9"),
             sample(2, 59, {"cpus": 0.25, "memory": None}, cpu_usage="0.9"), sample(3, 30, cpu_usage="1.0"),  # no nested usage: 0
             sample(4, 10, {"cpus": 7, "memory": -1}, series="s/b"), "{}", *damaged]
    for name, order in (("a", lines), ("b", lines[::-1])):
        path = tmp_path / name
        path.mkdir()
        (path / "part-0.txt").write_text("\n".join(order[:4]) + "\n")
        (path / "part-1.txt").write_text("\n".join(order[4:]) + "\n")
        got = {r.series_id: tuple(r)[1:] for r in jobs.json_trace_hourly_usage(spark, str(path)).collect()}
        hour = datetime.datetime(2024, 1, 2, 3)
        assert got == {"s/a": (hour, 3, (32 + 16 + 3.2) / 3, (64 + 12.8 + 12.8) / 3, 32.0), "s/b": (hour, 1, 64.0, 12.8, 64.0)}
        kept = [r.damaged for r in read_usage_trace(spark, str(path)).where("damaged IS NOT NULL").collect()]
        assert sorted(kept) == sorted(damaged)


def test_text_readings_count_where_no_line_has_nested_ones(spark, tmp_path):
    (tmp_path / "t.txt").write_text(sample(1, 0, cpu_usage=" 5e-1 ", memory_usage="n/a") + "\n" + sample(2, 5, {"cpus": 1, "memory": 1})[:-1])
    row = jobs.json_trace_hourly_usage(spark, str(tmp_path)).first()
    assert (row.n_samples, row.cpu_usage, row.memory_usage) == (1, 32.0, 12.8)
