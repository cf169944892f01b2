"""Keyed tables under restarts, and the end of the application."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lotwise.plans import streams
from lotwise.session import shared_folder
from lotwise.streaming import app


def add(current, batch):
    return batch if current is None else current.union(batch)


def files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_vehicles_inside_whatever_the_order_of_arrival(spark):
    pick, start = random.Random(5), dt.datetime(2026, 3, 1)
    made = [(n, pick.choice(["in", "in", "out", "exit"]), pick.choice([None, *range(1, 12)]), start + dt.timedelta(hours=pick.randrange(40)), pick.randrange(3))
            for n in range(150)]
    last = {a[2]: a for a in sorted(made, key=lambda a: (a[3], a[0])) if a[2] is not None}
    want = {(v, a[4], a[3], "P1" if v == 1 else None, 7 if v == 1 else None) for v, a in last.items() if a[1] == "in"}
    vehicles = spark.createDataFrame([(1, "P1", 7), (99, "P9", 7)], "id long, license_plate string, owner_id long")
    schema = "id long, activity_type string, vehicle_id long, timestamp timestamp, parking_lot_id int"
    for _ in range(2):
        pick.shuffle(made)
        root = shared_folder(spark, "inside-test")
        for n in range(0, 150, 50):  # stopped and started again between the batches
            spark.createDataFrame(made[n:n + 50], schema).write.mode("append").parquet(f"{root}/in")
            table = streams.last_activities(spark, f"{root}/table")
            query = (spark.readStream.schema(schema).parquet(f"{root}/in").writeStream.option("checkpointLocation", f"{root}/checkpoint")
                     .trigger(availableNow=True).foreachBatch(table.sink()).start())
            query.awaitTermination()
        assert {tuple(r) for r in streams.vehicles_inside(table.read(), vehicles).collect()} == want


def test_the_application_ends_with_its_first_query(spark, monkeypatch):
    root = shared_folder(spark, "run-test")

    def start(name, fails):
        def batch(df, _):
            if fails:
                raise ValueError("made to fail")
        stream = spark.readStream.format("rate").load().select(F.col("value"))
        return stream.writeStream.option("checkpointLocation", f"{root}/{name}").foreachBatch(batch).start()

    earlier = start("earlier", False)
    earlier.stop()  # a query that ended before does not end the application
    queries = [start("a", False), start("b", True)]
    monkeypatch.setattr(app, "start_all", lambda *_: queries)
    with pytest.raises(Exception, match="made to fail"):
        app.run(spark, None)
    assert not any(q.isActive for q in queries)
