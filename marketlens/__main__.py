"""Command line for the marketplace jobs.

    python -m marketlens prepare SOURCE OUTPUT       # load, repair, deduplicate, validate and write the tables
    python -m marketlens refresh EXPORTS OUTPUT      # from raw CSV exports to prepared tables and stored reports
    python -m marketlens reports TABLES OUTPUT       # write every business report under OUTPUT
    python -m marketlens report NAME TABLES          # show one report
    python -m marketlens check TABLES                # show the violation count of every key rule
    python -m marketlens stream-orders ORDERS WORK   # keep monthly order counts current from a folder of files

The session comes from the environment (``spark-submit`` settings or a local master); ``spark.checkpoint.dir`` must
name storage shared by the cluster.
"""

from __future__ import annotations

import argparse

from marketlens.operators.integrity import integrity_report
from marketlens.plans.prepare_job import prepare_marketplace
from marketlens.plans.refresh_job import refresh_marketplace
from marketlens.plans.report_job import ALL_REPORTS, REPORTS, run_reports
from marketlens.session import build_session
from marketlens.sources.tables import Tables
from marketlens.streaming import monthly


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description="Marketplace analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("prepare", help="prepare the raw tables")
    p.add_argument("source")
    p.add_argument("output")
    f = sub.add_parser("refresh", help="import CSV exports, prepare them and write every report")
    f.add_argument("exports")
    f.add_argument("output")
    r = sub.add_parser("reports", help="write every report")
    r.add_argument("tables")
    r.add_argument("output")
    one = sub.add_parser("report", help="show one report")
    one.add_argument("name", choices=sorted(ALL_REPORTS))
    one.add_argument("tables")
    c = sub.add_parser("check", help="show key-rule violations")
    c.add_argument("tables")
    s = sub.add_parser("stream-orders", help="monthly order counts from a stream of order files")
    s.add_argument("orders")
    s.add_argument("work")
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping at the end")
    args = parser.parse_args(argv)

    spark = build_session("marketlens")
    if args.command == "prepare":
        prepare_marketplace(spark, args.source, args.output).show(truncate=False)
    elif args.command == "refresh":
        refresh_marketplace(spark, args.exports, args.output).show(len(REPORTS) + 9, truncate=False)
    elif args.command == "reports":
        run_reports(Tables(spark, args.tables), args.output).show(len(REPORTS), truncate=False)
    elif args.command == "report":
        ALL_REPORTS[args.name](Tables(spark, args.tables)).show(50, truncate=False)
    elif args.command == "check":
        integrity_report(Tables(spark, args.tables)).show(truncate=False)
    else:
        work = args.work.rstrip("/")
        query = monthly.orders_by_month_stream(spark, args.orders, f"{work}/checkpoint", f"{work}/output",
                                               until_done=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        monthly.orders_by_month_result(spark, f"{work}/output").show(200, truncate=False)


if __name__ == "__main__":
    main()
