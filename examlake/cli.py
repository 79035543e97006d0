"""Command-line entry point, for ``spark-submit`` or ``python -m examlake``.

Examples::

    # Curate every delivered row and publish the state-partitioned table.
    spark-submit examlake/cli.py publish --data-dir s3a://bucket/raw \\
        --target s3a://bucket/curated --database exam_db --table exam_microdata

    # The same from delivered CSV files, then a report on the published table.
    spark-submit examlake/cli.py publish --csv /data/lote_1.csv /data/lote_2.csv --target /data/curated
    spark-submit examlake/cli.py report state_ranking --published exam_db.exam_microdata

    # Run one report and save it as Parquet (or print it with --show).
    python -m examlake report state_ranking --data-dir /data/exam --uf SE --out /tmp/ranking

The data folder holds one Parquet dataset per table (``exam_entries.parquet``,
``exam_files.parquet``, ``exam_published.parquet``, ``municipalities.parquet``,
``federation_units.parquet``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .jobs import audits, distributions, ingest, models, national_reports, publishing, state_reports
from .plans.publishing import publish_exam_table
from .session import build_session
from .sources.delivery import read_csv_files
from .sources.tables import PUBLISHED_SETTING, entries, states

# Every report a user can run by name: name -> job taking (spark, data_dir, **parameters).
REPORTS = {
    name: getattr(module, name)
    for module in (state_reports, national_reports, distributions, audits, ingest, models)
    for name, member in inspect.getmembers(module, inspect.isfunction)
    if member.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(member).parameters), None) == "spark"
}


def _parameters(args: argparse.Namespace) -> dict:
    params = {}
    for key in ("uf", "k", "min_count", "min_each", "threshold", "fraction", "seed"):
        value = getattr(args, key, None)
        if value is not None:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="examlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    pub = sub.add_parser("publish", help="curate deliveries and publish the state-partitioned table")
    pub.add_argument("--data-dir", help="data folder; deliveries are its exam_entries unless --csv is given")
    pub.add_argument("--csv", nargs="+", help="delivered CSV files to publish")
    pub.add_argument("--target", required=True)
    pub.add_argument("--database", default=publishing.DEFAULT_DATABASE)
    pub.add_argument("--table", default=publishing.DEFAULT_TABLE)
    pub.add_argument("--quarantine", default=None, help="folder for rows that cannot be used as delivered")

    rep = sub.add_parser("report", help="run one report by name")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--data-dir", help="data folder; not needed for a report on --published alone")
    rep.add_argument("--published", help="catalog table or path (with a slash) of the published store to report on")
    rep.add_argument("--out", default=None, help="write the result as Parquet here")
    rep.add_argument("--show", action="store_true", help="print the result")
    rep.add_argument("--uf")
    rep.add_argument("--k", type=int)
    rep.add_argument("--min-count", dest="min_count", type=int)
    rep.add_argument("--min-each", dest="min_each", type=int, help="smallest group on each side of a gap")
    rep.add_argument("--threshold", type=float)
    rep.add_argument("--fraction", type=float)
    rep.add_argument("--seed", type=int)

    args = parser.parse_args(argv)
    if args.command == "publish" and not args.data_dir and (args.quarantine or not args.csv):
        parser.error("publish needs --csv or --data-dir, and --data-dir for its list of states with --quarantine")
    if args.command == "report" and not (args.data_dir or args.published):
        parser.error("report needs --data-dir or --published")
    spark = build_session()
    if args.command == "publish":
        result = publish_exam_table(
            spark,
            read_csv_files(spark, args.csv) if args.csv else entries(spark, args.data_dir),
            args.target,
            args.database,
            args.table,
            quarantine_path=args.quarantine,
            states=states(spark, args.data_dir) if args.quarantine else None,
        )
        print(
            f"published {result.table} at {result.path}: {result.rows_read} rows read, "
            f"{result.rows_present} present at all tests, {result.rows_complete} published"
        )
        return 0
    if args.published:
        spark.conf.set(PUBLISHED_SETTING, args.published)
    job = REPORTS[args.name]
    accepted = inspect.signature(job).parameters
    try:
        df = job(spark, args.data_dir or "", **{k: v for k, v in _parameters(args).items() if k in accepted})
    finally:
        if args.published:
            spark.conf.unset(PUBLISHED_SETTING)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
