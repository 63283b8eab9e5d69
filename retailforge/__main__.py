"""Command line: ``python -m retailforge <command> ...``.

* ``refresh RAW_DIR ROOT`` rebuilds every silver and gold table under ROOT
  and prints the row count of each; ``--refresh-id`` finishes a stopped run.
* ``update ROOT`` takes only raw files added since the last update into the
  silver and gold tables under ROOT.
* ``deliver ROOT PATH=TABLE ...`` appends CSV exports as ``ingest`` does and,
  if every file loaded, rebuilds silver and gold.
* ``run NAME RAW_DIR OUT`` runs one job or report of
  :mod:`retailforge.plans.entrypoints` and writes its rows to OUT as Parquet;
  with ``--root`` reports read the tables a refresh published there.
* ``ingest ROOT PATH=TABLE ...`` appends CSV exports to the raw zone under
  ROOT with one load stamp and prints a status per file.
* ``list`` prints the names ``run`` accepts.
"""

from __future__ import annotations

import argparse
import inspect

from retailforge.plans import entrypoints


def runnable() -> dict:
    return {
        name: fn for name, fn in vars(entrypoints).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == entrypoints.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retailforge")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild silver and gold")
    refresh.add_argument("raw_dir")
    refresh.add_argument("root")
    refresh.add_argument("--as-of", default=None, help="date for customer ages, yyyy-mm-dd; today by default")
    refresh.add_argument("--refresh-id", default=None, help="finish the stopped refresh with this id")
    refresh.add_argument("--parallelism", type=int, default=4)
    run = sub.add_parser("run", help="run one job or report and write its rows as Parquet")
    run.add_argument("name")
    run.add_argument("raw_dir")
    run.add_argument("out")
    run.add_argument("--root", default=None, help="read tables a refresh published under this lake root")
    run.add_argument("--as-of", default=None, help="date for customer ages, yyyy-mm-dd; today by default")
    update = sub.add_parser("update", help="take new raw files into silver and gold")
    update.add_argument("root")
    update.add_argument("--as-of", default=None, help="date for customer ages, yyyy-mm-dd; today by default")
    update.add_argument("--parallelism", type=int, default=4)
    ingest = sub.add_parser("ingest", help="append CSV exports to the raw zone")
    deliver = sub.add_parser("deliver", help="append CSV exports and rebuild silver and gold if all loaded")
    for command in (ingest, deliver):
        command.add_argument("root")
        command.add_argument("exports", nargs="+", help="PATH=TABLE, for example sales.csv=raw_sales")
        command.add_argument("--parallelism", type=int, default=4)
    deliver.add_argument("--as-of", default=None, help="date for customer ages, yyyy-mm-dd; today by default")
    sub.add_parser("list", help="names accepted by run")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(runnable())))
        return

    from retailforge.session import build_session

    spark = build_session()
    if args.command == "refresh":
        from retailforge.plans.refresh import FullRefresh
        from retailforge.sources.lake import Lake

        job = FullRefresh(spark, args.raw_dir, Lake(spark, args.root), args.as_of,
                          args.refresh_id, args.parallelism)
        print(f"refresh {job.refresh_id}")
        job.run().show(30, truncate=False)
    elif args.command == "ingest":
        from retailforge.sources.ingest import ingest_exports
        from retailforge.sources.lake import Lake

        manifest = dict(item.rsplit("=", 1) for item in args.exports)
        ingest_exports(spark, manifest, Lake(spark, args.root), parallelism=args.parallelism).show(truncate=False)
    elif args.command == "update":
        from retailforge.sources.lake import Lake
        from retailforge.streaming.incremental import incremental_refresh

        incremental_refresh(Lake(spark, args.root), args.as_of, args.parallelism).show(30, truncate=False)
    elif args.command == "deliver":
        from retailforge.plans.delivery import load_delivery
        from retailforge.sources.lake import Lake

        manifest = dict(item.rsplit("=", 1) for item in args.exports)
        statuses = load_delivery(spark, manifest, Lake(spark, args.root), as_of=args.as_of, parallelism=args.parallelism)
        statuses.show(truncate=False)
        if not statuses.where("status <> 'loaded'").isEmpty():
            raise SystemExit("some files failed: silver and gold stay as they were")
    else:
        job = runnable()[args.name]
        given = {"root": args.root, "as_of": args.as_of}
        options = {k: v for k, v in given.items() if v and k in inspect.signature(job).parameters}
        job(spark, args.raw_dir, **options).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
