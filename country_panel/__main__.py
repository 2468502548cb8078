"""Command line: run analyses over a folder of tables and write or print each result.

    python -m country_panel DATA_DIR [NAME ...] [--out FOLDER] [--master URL]

With no names the five analyses run.  With ``--out`` each result is written
as Parquet to ``FOLDER/<name>``; otherwise all rows are printed, one JSON object a line.
The master and other settings are those of ``spark-submit`` unless ``--master`` is given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from country_panel.runner import resolve, run_named_analyses
from country_panel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="country_panel", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("names", nargs="*", help="analyses to run (default: all five)")
    parser.add_argument("--out", help="write each result as Parquet under this folder")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    results = run_named_analyses(spark, args.data_dir, resolve(args.names or None))
    for name, df in results.items():
        if args.out:
            df.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{name}")
        else:
            print(f"== {name}")
            for row in df.select(F.to_json(F.struct("*"))).toLocalIterator():
                print(row[0])


if __name__ == "__main__":
    main()
