"""Command line for the path-to-path jobs: ``python -m adpulse <job> [options]``.

Examples::

    python -m adpulse ingest --text /logs/2026-03-01 --out /warehouse/adlog --codec zstd \\
        --partition-by provincename,cityname --quarantine /warehouse/adlog_bad
    python -m adpulse area-funnel-text --log /warehouse/adlog --out /reports/area_funnel
    python -m adpulse app-funnel-text --from-text --lines /logs/2026-03-01 --dict-lines apps.tsv --out /reports/apps
    python -m adpulse profiles --log /warehouse/adlog --dict apps.tsv --stop stop.txt --out /profiles

Jobs that push to a key-value store take ``--connect package.module:factory``,
a callable (importable on the executors) returning a client with ``set`` and ``close``.
"""

from __future__ import annotations

import argparse
import importlib

from adpulse.session import build_session, tune


def _factory(spec: str | None):
    if not spec:
        return None
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, build a session and run one job."""
    parser = argparse.ArgumentParser(prog="adpulse")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="raw log text -> typed Parquet log")
    p.add_argument("--text", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--codec", default="snappy")
    p.add_argument("--partition-by", default="")
    p.add_argument("--quarantine", default=None)

    for name in ("area-funnel-text", "area-counts-json"):
        p = sub.add_parser(name)
        p.add_argument("--log", required=True)
        p.add_argument("--out", required=True)

    for name in ("area-counts-db", "area-funnel-db"):
        p = sub.add_parser(name)
        p.add_argument("--log", required=True)
        p.add_argument("--url", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--user", default=None)
        p.add_argument("--password", default=None)
        p.add_argument("--driver", default=None)

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--from-text", action="store_true",
                       help="--lines and --dict-lines name text files instead of tables (file_name, line_no, line)")

    p = sub.add_parser("area-funnel-lines", parents=[files])
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("app-funnel-text", parents=[files])
    p.add_argument("--lines", required=True)
    p.add_argument("--dict-lines", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("app-funnel-store-text", parents=[files])
    p.add_argument("--lines", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("load-app-dict", parents=[files])
    p.add_argument("--dict-lines", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--connect", default=None)

    p = sub.add_parser("business-store")
    p.add_argument("--log", required=True)
    p.add_argument("--responses", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--fetch", default=None, help="package.module:function(lat, long) -> (status, body)")
    p.add_argument("--connect", default=None)

    p = sub.add_parser("quarantine-responses")
    p.add_argument("--responses", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("profiles")
    p.add_argument("--log", required=True)
    p.add_argument("--dict", required=True)
    p.add_argument("--dict-id-field", type=int, default=4, help="position of the app id in the dictionary")
    p.add_argument("--stop", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--store", default=None)

    args = parser.parse_args(argv)
    spark = tune(build_session(master=args.master, app_name=f"adpulse-{args.job}"))

    from adpulse.plans import apps, geo, ingest, reports, tags

    if args.job == "ingest":
        parts = [c for c in args.partition_by.split(",") if c]
        ingest.ingest_text_job(spark, args.text, args.out, args.codec, parts or None, args.quarantine)
    elif args.job == "area-funnel-text":
        reports.area_funnel_text_job(spark, args.log, args.out)
    elif args.job == "area-counts-json":
        reports.area_counts_json_job(spark, args.log, args.out)
    elif args.job in ("area-counts-db", "area-funnel-db"):
        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        job = reports.area_counts_db_job if args.job == "area-counts-db" else reports.area_funnel_db_job
        job(spark, args.log, args.url, args.table, props)
    elif args.job == "area-funnel-lines":
        ingest.area_funnel_from_lines_job(spark, args.lines, args.out, text=args.from_text)
    elif args.job == "app-funnel-text":
        apps.app_funnel_text_job(spark, args.lines, args.dict_lines, args.out, text=args.from_text)
    elif args.job == "app-funnel-store-text":
        apps.app_funnel_store_text_job(spark, args.lines, args.store, args.out, text=args.from_text)
    elif args.job == "load-app-dict":
        apps.load_app_dictionary_job(spark, args.dict_lines, args.store, args.out, _factory(args.connect),
                                     args.from_text)
    elif args.job == "business-store":
        geo.business_store_job(spark, args.log, args.responses, args.store, args.out,
                               _factory(args.fetch), _factory(args.connect))
    elif args.job == "quarantine-responses":
        geo.quarantine_responses_job(spark, args.responses, args.out)
    elif args.job == "profiles":
        tags.user_profiles_job(spark, args.log, args.dict, args.stop, args.out, args.store,
                               dict_id_field=args.dict_id_field)
    spark.stop()


if __name__ == "__main__":
    main()
