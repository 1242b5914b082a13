"""Command line: run the loaders and the reports as Spark jobs.

    spark-submit --py-files price_trends.zip -m price_trends load SOURCE STORE
    python -m price_trends load /data/incoming /data/trends --quarantine /data/rejected
    python -m price_trends load-per-file /data/incoming /data/trends-per-file
    python -m price_trends upsert /data/new-files /data/trends
    python -m price_trends stream /data/incoming /data/trends --checkpoint /shared/cp/trends
    python -m price_trends rank /data/trends /data/reports/top-growth --start 2020 --end 2024
    python -m price_trends history /data/trends 33 "MONTFÉRAC-LA-SOURCE"
"""

from __future__ import annotations

import argparse
import sys

from price_trends.config import END_YEAR, START_YEAR, TOP_K, build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="price_trends", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="replace the store with the trends of a folder")
    load.add_argument("source")
    load.add_argument("store")
    load.add_argument("--quarantine", default=None, help="where to write rejected lines")

    per_file = sub.add_parser("load-per-file", help="store each file's own batch of trends")
    per_file.add_argument("source")
    per_file.add_argument("store")

    upsert = sub.add_parser("upsert", help="replace the years the folder's files cover")
    upsert.add_argument("source")
    upsert.add_argument("store")

    stream = sub.add_parser("stream", help="keep the store current as files land")
    stream.add_argument("source")
    stream.add_argument("store")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--ledger", default=None, help="eligible-sales ledger (default: under the checkpoint)")
    stream.add_argument("--once", action="store_true", help="process the files present, then stop")

    rank = sub.add_parser("rank", help="top growth per department, written as Parquet")
    rank.add_argument("store")
    rank.add_argument("output")
    rank.add_argument("--start", type=int, default=START_YEAR)
    rank.add_argument("--end", type=int, default=END_YEAR)
    rank.add_argument("-k", type=int, default=TOP_K)

    history = sub.add_parser("history", help="print one commune's stored history")
    history.add_argument("store")
    history.add_argument("dept")
    history.add_argument("commune")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "load":
        from price_trends.plans.etl import run_etl
        run_etl(spark, args.source, args.store, quarantine=args.quarantine).show()
    elif args.command == "load-per-file":
        from price_trends.plans.etl import run_etl_per_file
        report, preview = run_etl_per_file(spark, args.source, args.store)
        report.orderBy("source_file").show(truncate=False)
        preview.orderBy("source_file", "code_dept", "commune", "annee").show(truncate=False)
    elif args.command == "upsert":
        from price_trends.plans.etl import run_upsert_years
        run_upsert_years(spark, args.source, args.store).show()
    elif args.command == "stream":
        from price_trends.streaming.file_loads import stream_refresh
        ledger = args.ledger or f"{args.checkpoint.rstrip('/')}-ledger"
        stream_refresh(spark, args.source, args.store, ledger, args.checkpoint,
                       available_now=args.once).awaitTermination()
    elif args.command == "rank":
        from price_trends.operators.analytics import top_growth_by_department
        from price_trends.sources.tables import read_store
        ranking = top_growth_by_department(read_store(spark, args.store), args.start, args.end, args.k)
        ranking.write.mode("overwrite").parquet(args.output)
    elif args.command == "history":
        from price_trends.operators.analytics import commune_history
        from price_trends.sources.tables import read_store
        commune_history(read_store(spark, args.store), args.dept, args.commune).show(100)
    return 0


if __name__ == "__main__":
    sys.exit(main())
