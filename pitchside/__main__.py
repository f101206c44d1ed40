"""Run one job from the command line.

    python -m pitchside JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a job function in ``pitchside.plans`` or
``pitchside.streaming.feeds`` (for example ``matchup_probabilities``);
DATA_DIR is the folder holding the input tables. With ``--out`` the result
is written there as Parquet (replacing it); otherwise ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pitchside.plans import forecasting, ingest, matrix, scorecards, segmentation, storage
from pitchside.session import build_session
from pitchside.streaming import feeds

MODULES = [matrix, scorecards, forecasting, segmentation, storage, ingest, feeds]


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m pitchside", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if started_here:
        spark.stop()


if __name__ == "__main__":
    main()
