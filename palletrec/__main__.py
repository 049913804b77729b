"""Run one query of the catalog from the command line.

    python -m palletrec QUERY TABLES_DIR [--param NAME=VALUE ...]
                         [--out PATH] [--show N] [--store ROOT]

The query runs on the feed tables under TABLES_DIR.  ``--param`` sets a
report parameter: dates as YYYY-MM-DD, lists comma-separated, e.g.
``--param start=2024-01-01 --param locations=041,007 --param choice=N``.  With ``--out`` the
result is written there as Parquet (the path must not exist yet); otherwise
the first rows are printed.  ``--store`` sets where jobs keep their stored tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging

from palletrec import catalog
from palletrec.session import local_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__}


def _coerce(default, text: str):
    """A command-line value in the type of the parameter's default."""
    if isinstance(default, dt.date) or default is None and _looks_like_date(text):
        return dt.date.fromisoformat(text)
    if isinstance(default, (tuple, list)):
        items = [t.strip() for t in text.split(",") if t.strip()]
        if default and all(isinstance(x, (int, float)) for x in default):
            return tuple(x if x == "All" else float(x) for x in items)
        return tuple(items)
    return text


def _looks_like_date(text: str) -> bool:
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def parameters(fn, pairs: list[str]) -> dict:
    """Keyword arguments for ``fn`` from NAME=VALUE pairs."""
    signature = inspect.signature(fn)
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in signature.parameters or name in ("spark", "tables_dir"):
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        out[name] = _coerce(signature.parameters[name].default, value)
    return out


def main(argv: list[str] | None = None) -> None:
    queries = available()
    parser = argparse.ArgumentParser(prog="palletrec", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables_dir")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--store")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("palletrec").setLevel(logging.INFO)
    spark = local_session(cores=args.cores)
    if args.store:
        spark.conf.set("spark.palletrec.store", args.store)
    fn = queries[args.query]
    df = fn(spark, args.tables_dir, **parameters(fn, args.param))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
