"""Stored jobs over the three feeds.

* feed jobs clean one feed, replace its stored table whole and optionally
  export it as CSV for a run date;
* report jobs read the stored cleaned feeds -- failing clearly when one is
  missing -- compare them, apply the report's filters and export;
* ``reconcile_all`` runs everything for one run date and is restartable.

Every stored table is read back from storage by the next step, so a step
never recomputes its inputs and a lost executor re-reads files instead of
replaying the chain from the raw tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletrec.operators import compare, erp, filters, legacy, pool
from palletrec.operators.joins import is_small
from palletrec.operators.pool import WidePool
from palletrec.plans.store import FeedMissing, Store, input_version
from palletrec.sources import tables
from palletrec.sources.csv_export import write_csv

log = logging.getLogger(__name__)

EXPORT_NAMES = {
    "legacy": "legacy-data",
    "erp": "erp-data",
    "pool": "pool-data",
}
# The keys that each feed is summed by, in which its exports are sorted.
EXPORT_ORDER = {
    "legacy": legacy.LEGACY_KEYS,
    "erp": erp.ERP_KEYS,
    # Receiving locations follow in ascending order.
    "pool": ["customer_po_number", "bill_of_lading", "ship_location", "sender_name",
             "receiver_name"],
}


def export_path(store: Store, name: str, run_date: dt.date) -> str:
    return store.path("exports", f"{name}-{run_date.isoformat()}")


# ---------------------------------------------------------------- feed jobs

def legacy_job(spark: SparkSession, tables_dir: str, store: Store,
               run_date: dt.date | None = None) -> DataFrame:
    """Clean the legacy extract, store it, export it; return the stored rows."""
    cleaned = legacy.clean_legacy(tables.legacy_extract(spark, tables_dir))
    stored = store.write(cleaned, "clean_legacy")
    if run_date is not None:
        write_csv(stored, export_path(store, EXPORT_NAMES["legacy"], run_date),
                  EXPORT_ORDER["legacy"], stored.count())
    return stored


def erp_job(spark: SparkSession, tables_dir: str, store: Store,
            run_date: dt.date | None = None) -> DataFrame:
    """Clean the erp extract, quarantine spoiled groups, store, export."""
    extract = tables.erp_extract(spark, tables_dir)
    groups = store.write(erp.erp_groups(extract), "erp_groups")
    store.write(groups.where(F.col("plt_qty").isNull())
                .select(*erp.ERP_KEYS, "lines", "bad_lines", "readable_pallets"),
                "poisoned_erp_groups")
    stored = store.write(groups.where(F.col("plt_qty").isNotNull())
                         .select(*erp.CLEAN_ERP_COLUMNS), "clean_erp")
    if run_date is not None:
        write_csv(stored, export_path(store, EXPORT_NAMES["erp"], run_date),
                  EXPORT_ORDER["erp"], stored.count())
    return stored


def receipt_map_job(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    return store.write(pool.receipt_map(tables.pool_movements(spark, tables_dir)), "receipt_map")


def write_pool_wide(movements: DataFrame, rmap: DataFrame, store: Store) -> DataFrame:
    """Stores the wide pool feed, and its totals for whoever joins or sorts it."""
    totals = store.write(pool.wide_pool(movements, rmap).totals, "pool_totals")
    return store.write(WidePool(totals, rmap, is_small(rmap)).rows(), "clean_pool_wide")


def pool_wide_job(spark: SparkSession, tables_dir: str, store: Store,
                  rmap: DataFrame | None = None) -> DataFrame:
    """Wide pool feed over the stored receipt map.  The map is broadcast only
    when its measured size allows, else joined by shuffle."""
    rmap = rmap if rmap is not None else receipt_map_job(spark, tables_dir, store)
    return write_pool_wide(tables.pool_movements(spark, tables_dir), rmap, store)


def stored_pool_wide(store: Store) -> WidePool:
    """The stored wide pool feed in its two parts."""
    _feed(store, "clean_pool_wide")
    rmap = _feed(store, "receipt_map")
    return WidePool(_feed(store, "pool_totals"), rmap, is_small(rmap))


def export_pool(store: Store, run_date: dt.date) -> int:
    """Export the stored wide pool feed; rows written."""
    return write_csv(stored_pool_wide(store).rows(EXPORT_ORDER["pool"]),
                     export_path(store, EXPORT_NAMES["pool"], run_date),
                     expected_rows=store.read("clean_pool_wide").count())


def current_pool_wide(spark: SparkSession, tables_dir: str, store: Store) -> WidePool:
    """The wide pool feed of the invoice lines as they are, for queries that store no feed."""
    movements = tables.pool_movements(spark, tables_dir)
    rmap = store.write(pool.receipt_map(movements), "current_receipt_map")
    return pool.wide_pool(movements, rmap, is_small(rmap))


def pool_narrow_job(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    movements = tables.pool_movements(spark, tables_dir)
    return store.write(pool.clean_pool_narrow(movements), "clean_pool_narrow")


def pool_job(spark: SparkSession, tables_dir: str, store: Store,
             run_date: dt.date | None = None) -> DataFrame:
    """Receipt map, wide and narrow pool feeds and the fan-out audit, all
    stored; the export writes the wide table.  Returns the narrow rows."""
    rmap = receipt_map_job(spark, tables_dir, store)
    pool_wide_job(spark, tables_dir, store, rmap)
    narrow = pool_narrow_job(spark, tables_dir, store)
    movements = tables.pool_movements(spark, tables_dir)
    store.write(pool.fanout_audit(movements, rmap), "fanout_audit")
    if run_date is not None:
        export_pool(store, run_date)
    return narrow


# ---------------------------------------------------------------- reports

def _feed(store: Store, name: str) -> DataFrame:
    try:
        return store.read(name)
    except FeedMissing as exc:
        raise FeedMissing(f"cleaned feed {name!r} is missing; run its feed job first") from exc


def legacy_report(spark: SparkSession, tables_dir: str, store: Store, start: dt.date,
                  end: dt.date, locations: Iterable[str] | str, run_date: dt.date | None = None
                  ) -> DataFrame:
    stored = legacy_job(spark, tables_dir, store, run_date)
    ranged = filters.filter_date_range(stored, start, end)
    return filters.filter_locations(ranged, locations)


def erp_report(spark: SparkSession, tables_dir: str, store: Store, locations: Iterable | str,
               label: str, run_date: dt.date | None = None) -> DataFrame:
    stored = erp_job(spark, tables_dir, store, run_date)
    chosen = filters.choice_list(locations)
    if filters.ALL not in chosen:
        stored = stored.where(F.col("ship_location").isin([float(x) for x in chosen]))
    return filters.filter_ship_receipt(stored, label)


def by_pool_legacy(store: Store, order: Iterable[str] = ()) -> DataFrame:
    return compare.pool_vs_legacy_by_pool(stored_pool_wide(store), _feed(store, "clean_legacy"),
                                          order)


def by_legacy(store: Store, order: Iterable[str] = ()) -> DataFrame:
    return compare.pool_vs_legacy_by_legacy(_feed(store, "clean_legacy"), stored_pool_wide(store),
                                            order=order)


def by_pool_erp(store: Store, order: Iterable[str] = ()) -> DataFrame:
    return compare.pool_vs_erp_by_pool(stored_pool_wide(store).by_po(), _feed(store, "clean_erp"),
                                       order)


def by_erp(store: Store, order: Iterable[str] = ()) -> DataFrame:
    return compare.pool_vs_erp_by_erp(_feed(store, "clean_erp"), stored_pool_wide(store).by_po(),
                                      order)


REPORTS = {
    "pool_vs_legacy_by_pool": by_pool_legacy,
    "pool_vs_legacy_by_legacy": by_legacy,
    "pool_vs_erp_by_pool": by_pool_erp,
    "pool_vs_erp_by_erp": by_erp,
}
REPORT_EXPORTS = {
    "pool_vs_legacy_by_pool": "compared-pool-legacy-by-pool",
    "pool_vs_legacy_by_legacy": "compared-pool-legacy-by-legacy",
    "pool_vs_erp_by_pool": "compared-pool-erp-by-pool",
    "pool_vs_erp_by_erp": "compared-pool-erp-by-erp",
}


def export_report(store: Store, report: str, choice: str, run_date: dt.date,
                  expected_rows: int) -> int:
    """Export a report, filtered by its Match choice only and sorted by the keys of the feed
    it is based on; rows written."""
    base = report.rpartition("_")[2]
    rows = REPORTS[report](store, [f"{key}_{base}" for key in EXPORT_ORDER[base]])
    return write_csv(filters.filter_match(rows, choice),
                     export_path(store, REPORT_EXPORTS[report], run_date),
                     expected_rows=expected_rows)


def report_job(store: Store, report: str, choice: str = filters.ALL,
               run_date: dt.date | None = None) -> DataFrame:
    """Build one report, store it and return it; with a run date also export
    it, filtered by its Match choice only."""
    rows = store.write(REPORTS[report](store), f"reports/{report}")
    if run_date is not None:
        export_report(store, report, choice, run_date, rows.count())
    return rows


def pool_legacy_report_by_pool(store: Store, choice: str,
                               run_date: dt.date | None = None) -> DataFrame:
    return filters.filter_match(
        report_job(store, "pool_vs_legacy_by_pool", choice, run_date), choice)


def pool_legacy_report_by_legacy(store: Store, start: dt.date, end: dt.date, choice: str,
                                 run_date: dt.date | None = None) -> DataFrame:
    report = report_job(store, "pool_vs_legacy_by_legacy", choice, run_date)
    ranged = filters.filter_date_range(report, start, end, "ship_date_legacy")
    return filters.filter_match(ranged, choice)


def pool_erp_report_by_pool(store: Store, choice: str, label: str,
                            run_date: dt.date | None = None) -> DataFrame:
    report = report_job(store, "pool_vs_erp_by_pool", choice, run_date)
    return filters.filter_ship_receipt(filters.filter_match(report, choice), label,
                                       "ship_or_receipt_erp")


def pool_erp_report_by_erp(store: Store, start: dt.date, end: dt.date, choice: str, label: str,
                           run_date: dt.date | None = None) -> DataFrame:
    report = report_job(store, "pool_vs_erp_by_erp", choice, run_date)
    ranged = filters.filter_date_range(report, start, end, "actual_ship_date_erp")
    return filters.filter_ship_receipt(filters.filter_match(ranged, choice), label,
                                       "ship_or_receipt_erp")


# ---------------------------------------------------------------- exports

def export_cleaned_feeds(spark: SparkSession, tables_dir: str, store: Store,
                         run_date: dt.date) -> DataFrame:
    """Clean and export the three feeds; one row per feed with rows written."""
    feeds = {
        "legacy": legacy_job(spark, tables_dir, store),
        "erp": erp_job(spark, tables_dir, store),
    }
    counts = [(feed, write_csv(rows, export_path(store, EXPORT_NAMES[feed], run_date),
                               EXPORT_ORDER[feed], rows.count()))
              for feed, rows in feeds.items()]
    pool_wide_job(spark, tables_dir, store)
    counts.append(("pool", export_pool(store, run_date)))
    return spark.createDataFrame(counts, "feed string, rows bigint")


def export_reconciliations(spark: SparkSession, tables_dir: str, store: Store,
                           run_date: dt.date, choices: dict[str, str] | None = None
                           ) -> DataFrame:
    """Export the four reports, each filtered by its Match choice only."""
    legacy_job(spark, tables_dir, store)
    erp_job(spark, tables_dir, store)
    pool_wide_job(spark, tables_dir, store)
    choices = choices or {}
    counts = []
    for name, build in REPORTS.items():
        counts.append((name, export_report(store, name, choices.get(name, filters.ALL), run_date,
                                           build(store).count())))
    return spark.createDataFrame(counts, "report string, rows bigint")


# ---------------------------------------------------------------- full run

def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the input files, so a resumed run only reuses outputs built
    from the same inputs."""
    names = ("legacy_extract", "erp_extract", "pool_movements")
    return input_version(*(tables.read_table(spark, tables_dir, name) for name in names))


# Outputs of one full run, in dependency order, with the outputs each reads.
RUN_STEPS = [
    ("clean_legacy", ()),
    ("clean_erp", ()),
    ("receipt_map", ()),
    ("clean_pool_wide", ("receipt_map",)),
    ("clean_pool_narrow", ()),
    ("pool_vs_legacy_by_pool", ("clean_pool_wide", "clean_legacy")),
    ("pool_vs_legacy_by_legacy", ("clean_legacy", "clean_pool_wide")),
    ("pool_vs_erp_by_pool", ("clean_pool_wide", "clean_erp")),
    ("pool_vs_erp_by_erp", ("clean_erp", "clean_pool_wide")),
]


def _waves(steps: list[tuple[str, tuple[str, ...]]]) -> list[list[tuple[str, tuple[str, ...]]]]:
    """Group steps into waves whose members depend only on earlier waves."""
    done: set[str] = set()
    waves = []
    pending = list(steps)
    while pending:
        wave = [s for s in pending if set(s[1]) <= done]
        waves.append(wave)
        done |= {name for name, _ in wave}
        pending = [s for s in pending if s not in wave]
    return waves


def reconcile_all(spark: SparkSession, tables_dir: str, store: Store,
                  run_date: dt.date, parallelism: int = 4) -> DataFrame:
    """Clean all feeds and run the four reconciliations for ``run_date``.

    Outputs go to ``runs/<run_date>/<fingerprint>/<output>``, the fingerprint
    naming the input files, so a run over changed inputs never overwrites the
    outputs of an earlier one.  After each output a marker records its row
    count; a rerun reuses an output when its marker is there and none of the
    outputs it reads was rebuilt in this run, so a run resumed after a
    failure completes the same set.  Outputs that do not depend on each
    other are built as concurrent Spark jobs, wave by wave: a comparison
    starts only after both of its cleaned feeds are written.  The manifest
    ``runs/<run_date>/manifest`` -- run date, fingerprint, outputs and row
    counts -- is written last and is what readers follow."""
    run = f"runs/{run_date.isoformat()}"
    fp = input_fingerprint(spark, tables_dir)
    rebuilt: set[str] = set()
    counts: dict[str, int] = {}
    run_store = Store(spark, store.path(run, fp[:16]))

    def movements() -> DataFrame:
        return tables.pool_movements(spark, tables_dir)

    builders = {
        "clean_legacy": lambda: legacy.clean_legacy(tables.legacy_extract(spark, tables_dir)),
        "clean_erp": lambda: erp.clean_erp(tables.erp_extract(spark, tables_dir)),
        "receipt_map": lambda: pool.receipt_map(movements()),
        "clean_pool_wide": lambda: write_pool_wide(
            movements(), run_store.read("receipt_map"), run_store),
        "clean_pool_narrow": lambda: pool.clean_pool_narrow(movements()),
        "pool_vs_legacy_by_pool": lambda: by_pool_legacy(run_store),
        "pool_vs_legacy_by_legacy": lambda: by_legacy(run_store),
        "pool_vs_erp_by_pool": lambda: by_pool_erp(run_store),
        "pool_vs_erp_by_erp": lambda: by_erp(run_store),
    }

    def step(name: str, deps: tuple[str, ...]) -> tuple[str, int, bool]:
        marker = f"_done/{name}"
        if not (set(deps) & rebuilt) and run_store.exists(marker):
            row = run_store.read(marker).first()
            if row is not None and row["fingerprint"] == fp:
                log.info("run %s: reusing %s (%s rows)", run_date, name, row["rows"])
                return name, int(row["rows"]), False
        built = builders[name]()
        stored = built if name == "clean_pool_wide" else run_store.write(built, name)
        n = stored.count()
        log.info("run %s: built %s (%d rows)", run_date, name, n)
        run_store.write(spark.createDataFrame(
            [(name, fp, n)], "output string, fingerprint string, rows bigint"), marker)
        return name, n, True

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool_:
        for wave in _waves(RUN_STEPS):
            for name, n, fresh in pool_.map(lambda s: step(*s), wave):
                counts[name] = n
                if fresh:
                    rebuilt.add(name)
    manifest = spark.createDataFrame(
        [(name, counts[name], run_date, fp, run_store.current_path(name)) for name, _ in RUN_STEPS],
        "output string, rows bigint, run_date date, fingerprint string, path string")
    store.write(manifest, f"{run}/manifest")
    return store.read(f"{run}/manifest").select("output", "rows")
