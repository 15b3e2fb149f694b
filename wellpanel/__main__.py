"""Run a panel job or a workflow from the command line.

    python -m wellpanel <job> <folder of Parquet tables> [--show N] [--output PATH]
    python -m wellpanel land <drop folder> <lake folder>
    python -m wellpanel load <lake folder> [--database NAME] [--table NAME] [--max-bad N]
    python -m wellpanel transform [--database NAME] [--table NAME]
    python -m wellpanel workflows <drop folder> <lake folder> [--database NAME] [--max-bad N]

Everything runs on the session ``SparkSession.builder.getOrCreate()`` gives (configure it with
``spark-submit`` options). ``--output`` writes the result as Parquet; otherwise the first rows
are shown. ``python -m wellpanel --list`` prints the job names.

Workflows keep their tables in a Hive catalog, so that one command finds what another stored. Without
a configured metastore, that is a folder ``metastore_db`` where the command runs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wellpanel.plans import analytics, country_effects, dashboard, model_jobs, quality, series, stats, storage, workflows
from wellpanel.sources.tables import DEFAULT_DATABASE, claim_output, mark_output

# The folders that each workflow takes, and its options.
WORKFLOWS = {
    "land": (workflows.land, ["drop_dir", "lake_dir"], []),
    "load": (workflows.load, ["lake_dir"], ["database", "table", "max_bad"]),
    "transform": (workflows.transform, [], ["database", "table"]),
    "workflows": (workflows.run_workflows, ["drop_dir", "lake_dir"], ["database", "max_bad"]),
}


def _jobs() -> dict:
    found = {}
    for module in (model_jobs, analytics, country_effects, dashboard, series, quality, stats, storage):
        for name in dir(module):
            if name.endswith("_job") and getattr(getattr(module, name), "__module__", "") == module.__name__:
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wellpanel", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job or workflow, see --list")
    parser.add_argument("folders", nargs="*", help="folder holding happiness_index.parquet, or the folders of a workflow")
    parser.add_argument("--database", default=DEFAULT_DATABASE, help="database of a workflow's tables")
    parser.add_argument("--table", default=workflows.RAW_TABLE, help="name of the raw table")
    parser.add_argument("--max-bad", type=int, default=workflows.DEFAULT_MAX_BAD, help="bad lines that a load accepts")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result to this Parquet folder")
    parser.add_argument("--list", action="store_true", help="print the names of jobs and workflows")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join([*WORKFLOWS, *sorted(jobs)]))
        return 0
    builder = SparkSession.builder.appName(f"wellpanel-{args.job}")
    if args.job in WORKFLOWS:
        run, folders, options = WORKFLOWS[args.job]
        if len(args.folders) != len(folders):
            parser.error(f"{args.job} takes {len(folders)} folders")
        result = run(builder.enableHiveSupport().getOrCreate(), *args.folders, **{o: getattr(args, o) for o in options})
    elif args.job in jobs and len(args.folders) == 1:
        result = jobs[args.job](builder.getOrCreate(), args.folders[0])
    else:
        parser.error(f"unknown job {args.job!r} or not one folder")
    if args.output:
        claim_output(result.sparkSession, args.output)
        result.write.mode("overwrite").parquet(args.output)
        mark_output(result.sparkSession, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
