"""Incremental warehouse loads: extend the dimensions with new members and append
the fact rows of a batch of newly landed sales to an existing warehouse.

Existing members keep their keys; new members are numbered after the greatest
existing key, in natural-key order among themselves, and only they are stored; they
keep their keys even if the load fails after that. The facts are stored last, under
the landing time up to which they reach, and the next load starts there even if the
log row of this one was lost, so every sale is loaded exactly once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.audit import AuditLog
from starforge.operators.keys import assign_dense_keys, lookup_key
from starforge.operators.merge import latest_per_key, merge_into, read_merged
from starforge.operators.sizing import Sized, materialize
from starforge.plans import warehouse as W
from starforge.plans.auditlog import read_log, read_watermark, rows_after
from starforge.plans.build import require_integrity, run_build
from starforge.plans.sales import REJECT_CSV_OPTIONS, clean, read_raw, transform, transformed_sales, validate
from starforge.schemas import FACT_COLUMNS
from starforge.session import new_run_folder
from starforge.sources.store import FULL_LOAD, LOAD, TableStore

EPOCH = dt.datetime(1970, 1, 1)
# What tells the versions of an order apart, the latest being the greatest.
ORDER_VERSION = ["ingested_at", "record_id"]


def _load_number(landed: dt.datetime | None) -> int:
    """A landing time as the name of a load: microseconds since 1970; 1 for the beginning of time."""
    return 1 if landed is None else (landed - EPOCH) // dt.timedelta(microseconds=1)


def _same_tuple(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_members(existing: W.Dimension, batch: DataFrame) -> Sized:
    """The members that only the batch has, keyed after the greatest existing key."""
    spec = existing.spec
    members = W.distinct_members(batch, spec)
    new = members.join(existing.keyed.for_join(), _same_tuple(members, existing.keyed.df, spec.natural), "left_anti")
    added = assign_dense_keys(new, spec.natural, spec.key)
    top = existing.keyed.df.agg(F.max(spec.key)).first()[0] or 0
    return Sized(added.df.withColumn(spec.key, F.col(spec.key) + F.lit(top)), added.rows, added.size_bytes)


def stored_dimensions(store: TableStore) -> dict[str, W.Dimension]:
    return W.restored_dimensions({name: store.read(name) for name in W.SPECS})


def loaded_up_to(store: TableStore) -> dt.datetime | None:
    """The landing time up to which earlier incremental loads have stored facts."""
    last = store.read_loads("fact_orders").agg(F.max(LOAD)).first()[0] or FULL_LOAD
    return None if last == FULL_LOAD else EPOCH + dt.timedelta(microseconds=last)


class _Batch:
    """Newly landed sales on their way into the warehouse."""

    def __init__(self, store: TableStore, rows: DataFrame, after: dt.datetime | None, audit: AuditLog):
        self.store, self.audit, self.load = store, audit, _load_number(after)
        self.kept, self.rejected = validate(rows)

    def extend_dimensions(self) -> tuple[DataFrame, dict[str, W.Dimension]]:
        """Quarantine invalid prices and store new members; returns the transformed sales and all dimensions."""
        with self.audit.stage("Price Validation") as st:
            st.records = self.store.write("rejects", self.rejected, self.load, fmt="csv", **REJECT_CSV_OPTIONS)
        transformed = materialize(transform(clean(self.kept)))
        done: dict[str, W.Dimension] = {}
        with self.audit.stage("Dimension Creation") as st:
            st.records = 0
            for name, known in stored_dimensions(self.store).items():
                added, old = new_members(known, transformed), known.keyed
                done[name] = W.Dimension(known.spec, Sized(old.df.unionByName(added.df), old.rows + added.rows,
                                                           old.size_bytes + added.size_bytes), done)
                if added.rows:
                    st.records += self.store.write(name, W.Dimension(known.spec, added, done).stored(), self.load, add=True)
        return transformed, done

    def checked(self, fact: DataFrame) -> DataFrame:
        """The fact rows, once their keys and those of all dimensions are known to be sound."""
        fact = materialize(fact)
        require_integrity({**{name: self.store.read(name) for name in W.SPECS}, "fact_orders": fact})
        return fact


def incremental_load(spark: SparkSession, raw: DataFrame, log: DataFrame, root: str,
                     audit: AuditLog | None = None) -> DataFrame:
    """Add the rows landed after the log's watermark to the warehouse at ``root``; returns their fact rows.

    ``Data Reading`` is logged once the facts are stored, and ends at the greatest
    landing time read, so the next run starts right after this batch. If that row was
    lost, a repeated load adds only what has landed since the facts were stored.
    """
    audit = audit or AuditLog(spark, f"{root}/process_log")
    store = TableStore(spark, f"{root}/warehouse").current()
    watermark = read_watermark(log)
    start = max(filter(None, (watermark, loaded_up_to(store))), default=None)
    batch = materialize(rows_after(raw, start))
    newest = batch.agg(F.max("ingested_at")).first()[0]
    if newest is not None:
        loading = _Batch(store, batch, start, audit)
        transformed, dimensions = loading.extend_dimensions()
        with audit.stage("Fact Creation") as st:
            st.records = store.write("fact_orders", loading.checked(W.build_fact(transformed, dimensions)), _load_number(newest))
    _log_reading(audit, raw, watermark)
    return store.read_loads("fact_orders").filter(F.col(LOAD) > (FULL_LOAD if watermark is None else _load_number(watermark))) \
        .drop(LOAD)


def _log_reading(audit: AuditLog, raw: DataFrame, watermark: dt.datetime | None) -> None:
    with audit.stage("Data Reading") as st:
        st.records, newest = rows_after(raw, watermark).agg(F.count(F.lit(1)), F.max("ingested_at")).first()
        st.end_time = newest or watermark
        st.remarks = f"watermark={watermark} new_watermark={newest}"


def merge_corrections(spark: SparkSession, raw: DataFrame, log: DataFrame, root: str,
                      audit: AuditLog | None = None) -> DataFrame:
    """Merge the rows landed after the log's watermark into the warehouse at ``root``, one fact row per order.

    The row of an order is that of its latest price-valid record: a correction replaces
    it and a redelivery adds none. Merging a batch again changes nothing, so a merge that failed
    is simply repeated. Only the parts of the fact that hold orders of the batch are rewritten.
    """
    audit = audit or AuditLog(spark, f"{root}/process_log")
    store = TableStore(spark, f"{root}/warehouse").current()
    orders = store.path("fact_orders_latest")
    if read_merged(spark, orders) is None:
        merge_into(orders, _built_records(store), "order_id", ORDER_VERSION)
    watermark = read_watermark(log)
    loading = _Batch(store, materialize(rows_after(raw, watermark)), watermark, audit)
    transformed, dimensions = loading.extend_dimensions()
    with audit.stage("Fact Creation") as st:
        versions = loading.checked(_versions(transformed, dimensions))
        st.records = versions.count()
        merge_into(orders, versions, "order_id", ORDER_VERSION)
    _log_reading(audit, raw, watermark)
    return read_merged(spark, orders).select(*FACT_COLUMNS)


def _built_records(store: TableStore) -> DataFrame:
    """The fact row of each record of the full build, with what tells the versions of its order apart.

    A build that kept these columns in its fact is read as it is; otherwise the keys are looked up again.
    """
    fact = store.read_loads("fact_orders").filter(F.col(LOAD) == FULL_LOAD)
    if set(ORDER_VERSION) <= set(fact.columns):
        return fact.select(*FACT_COLUMNS, *ORDER_VERSION)
    return W.build_fact(store.read("transformed"), stored_dimensions(store), also=ORDER_VERSION)


def _versions(transformed: DataFrame, dimensions: dict[str, W.Dimension]) -> DataFrame:
    """The fact row of each order's latest record. Fact rows are narrower than sales, so these are what is compared."""
    return latest_per_key(W.build_fact(transformed, dimensions, also=ORDER_VERSION), "order_id", ORDER_VERSION)


class _LoggedSales:
    """The raw sales, the audit log of earlier reads, and a warehouse built from the sales read so far."""

    def __init__(self, spark: SparkSession, data_dir: str, lineage: list[str] | None = None):
        self.raw, self.log = read_raw(spark, data_dir), read_log(spark, data_dir)
        self.root = new_run_folder(spark, "incremental-load")
        self.watermark = read_watermark(self.log)
        read = F.lit(False) if self.watermark is None else F.col("ingested_at") <= F.lit(self.watermark)
        run_build(spark, self.raw.filter(read), self.root, f"{self.root}/published", lineage=lineage)
        self.store = TableStore(spark, f"{self.root}/warehouse").current()

    def load(self) -> DataFrame:
        return incremental_load(self.raw.sparkSession, self.raw, self.log, self.root)


def incremental_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales that landed after the last successful read in the audit log, added to the warehouse."""
    sales = _LoggedSales(spark, data_dir)
    sales.load()
    return rows_after(sales.raw, sales.watermark)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows that an incremental load adds to the existing warehouse."""
    return _LoggedSales(spark, data_dir).load()


def merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after newly landed sales are merged into it: every order once, in its latest version."""
    sales = _LoggedSales(spark, data_dir, lineage=ORDER_VERSION)
    return merge_corrections(spark, sales.raw, sales.log, sales.root)


def compare_keys(after: W.Dimension, before: W.Dimension, refreshed: W.Dimension) -> DataFrame:
    """Each member of ``after`` with the keys that equal members have in the other two."""
    spec, out = after.spec, after.keyed.df
    for other, name in ((before, "existing_id"), (refreshed, "refreshed_id")):
        known = Sized(other.keyed.df.withColumnRenamed(spec.key, name), other.keyed.rows, other.keyed.size_bytes)
        out = lookup_key(out, known, spec.natural, name, keep=True)
    return out.select(F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("member_id"), "existing_id",
                      "refreshed_id")


def dimension_key_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's key before and after an incremental load, and after a full refresh."""
    sales = _LoggedSales(spark, data_dir)
    before = stored_dimensions(sales.store)
    sales.load()
    after = stored_dimensions(sales.store)
    refreshed = W.build_all_dimensions(materialize(transformed_sales(spark, data_dir)))
    return reduce(DataFrame.unionByName, [compare_keys(after[n], before[n], refreshed[n]) for n in W.SPECS])
