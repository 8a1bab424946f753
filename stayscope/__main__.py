"""Command line: run a job of the package against a data root.

    python -m stayscope warehouse --raw /data/raw --out /data/warehouse
    python -m stayscope lake --raw /data/raw --out /data/lake [--csv /data/export]
    python -m stayscope query mart_avg_price_city --raw /data/raw [--out /data/result]

``query`` runs one plan by its name (see ``stayscope.catalog``) and shows it,
or writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stayscope")
    sub = parser.add_subparsers(dest="command", required=True)
    wh = sub.add_parser("warehouse", help="rebuild the warehouse tables and marts")
    wh.add_argument("--raw", required=True)
    wh.add_argument("--out", required=True)
    wh.add_argument("--calendar-by-month", action="store_true")
    lk = sub.add_parser("lake", help="rebuild the scored review lake")
    lk.add_argument("--raw", required=True)
    lk.add_argument("--out", required=True)
    lk.add_argument("--csv")
    q = sub.add_parser("query", help="run one plan by name")
    q.add_argument("name")
    q.add_argument("--raw", required=True)
    q.add_argument("--out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stayscope-{args.command}").getOrCreate()
    from stayscope.plans import jobs
    if args.command == "warehouse":
        jobs.refresh_warehouse(spark, args.raw, args.out, calendar_by_month=args.calendar_by_month).show(20, False)
    elif args.command == "lake":
        jobs.refresh_lake(spark, args.raw, args.out, csv_export=args.csv).show(20, False)
    else:
        from stayscope.catalog import plan_by_name
        df = plan_by_name(args.name)(spark, args.raw)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, False)


if __name__ == "__main__":
    main()
