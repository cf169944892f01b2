"""Command line: run the parking streaming application.

    python -m lotwise.streaming --tables DIR --topics DIR --checkpoints DIR --output DIR
        [--brokers HOST:PORT] [--jdbc-url URL --jdbc-user USER --jdbc-password PASS]
        [--messages DIR] [--counts-mode complete|update] [--keep-rejects] [--once]

Lookup tables come from Parquet under ``--tables`` or, with ``--jdbc-url``,
from the database (tables ``vehicles``, ``sensors`` and ``parking_spaces``).
Topics come from brokers with ``--brokers``, else from topic folders under
``--topics``.  ``--messages`` streams raw device messages (received_at,
mqtt_topic, client_id, payload) from a folder through the routing rule;
without it the ``sensors`` topic is expected to be fed already.  ``--once``
processes what is available and stops; otherwise the application runs until
one of its queries ends.  Broker and database settings may also come from
the environment: KAFKA_BROKERS, DB_URL, DB_USER, DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import os

from lotwise.session import build_session
from lotwise.sources.tables import (PARKING_SPACE, SENSOR_REGISTRY, VEHICLE_REGISTRY, read_jdbc,
                                    read_table)
from lotwise.streaming import app


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m lotwise.streaming", description=__doc__.split("\n")[0])
    p.add_argument("--tables", help="folder of Parquet lookup tables")
    p.add_argument("--topics", required=True, help="folder of topic folders (when no brokers)")
    p.add_argument("--checkpoints", required=True, help="shared folder for query checkpoints")
    p.add_argument("--output", required=True, help="shared folder for the keyed tables")
    p.add_argument("--brokers", default=os.environ.get("KAFKA_BROKERS"))
    p.add_argument("--jdbc-url", default=os.environ.get("DB_URL"))
    p.add_argument("--jdbc-user", default=os.environ.get("DB_USER"))
    p.add_argument("--jdbc-password", default=os.environ.get("DB_PASSWORD"))
    p.add_argument("--messages", help="folder of raw device messages to route")
    p.add_argument("--counts-mode", default="complete", choices=["complete", "update"])
    p.add_argument("--keep-rejects", action="store_true",
                   help="write records that cannot be wrapped to a side topic instead of failing")
    p.add_argument("--once", action="store_true", help="process available input, then stop")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse(argv)
    spark = build_session("lotwise-streaming")
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": args.jdbc_password or ""}
        vehicles = read_jdbc(spark, args.jdbc_url, "vehicles", props)
        sensors = read_jdbc(spark, args.jdbc_url, "sensors", props)
        spaces = read_jdbc(spark, args.jdbc_url, "parking_spaces", props)
    else:
        vehicles = read_table(spark, args.tables, VEHICLE_REGISTRY)
        sensors = read_table(spark, args.tables, SENSOR_REGISTRY)
        spaces = read_table(spark, args.tables, PARKING_SPACE)
    cfg = app.AppConfig(topics=args.topics, checkpoints=args.checkpoints, tables=args.output,
                        vehicles=vehicles.select("id", "vehicle_type"), sensors=sensors, spaces=spaces,
                        counts_mode=args.counts_mode, on_reject="drop" if args.keep_rejects else "error",
                        brokers=args.brokers)
    messages = None
    if args.messages:
        from lotwise.plans.streams import SENSOR_MESSAGE
        messages = spark.readStream.schema(SENSOR_MESSAGE).parquet(args.messages)
    if args.once:
        app.run_available(spark, cfg, messages)
    else:
        app.run(spark, cfg, messages)


if __name__ == "__main__":
    main()
