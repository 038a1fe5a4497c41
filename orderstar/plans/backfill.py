"""Replay of many export files onto the star schema, computed set-based.

Applying files one by one in date order is equivalent to a handful of
grouped operations, because every rule of the daily load is a first-wins or
last-wins rule, and whether a file fails depends on that file alone:

* a file fails when one of its rows breaks a load constraint, and a failed
  file changes nothing;
* a dimension member keeps the name it got from the first file holding it;
* an order keeps client, product, order date, region and rep from its first
  version (the stored fact, else its first file) and takes quantity, price,
  delivery date, status and JSON from its last file.

So the whole history is one window for constraints and dedup, two small
aggregates per dimension and one ``min_by``/``max_by`` aggregate per order,
instead of thousands of sequential merges.  The result equals the daily job
applied file after file.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.cleaning import clean_staged_rows, null_tokens
from orderstar.operators.constraints import rule_columns
from orderstar.operators.dedup import dedup_orders, without_json
from orderstar.operators.dimensions import CLIENT, PRODUCT, assign_keys, join_members, max_key
from orderstar.operators.files import file_day, file_order_key
from orderstar.operators.operations import late_arrivals
from orderstar.plans.store import NULL_PART, Run, StarStore, month_part
from orderstar.schemas import (FACT_COLUMNS, FACT_SCHEMA, IMMUTABLE_FACT_COLUMNS, MUTABLE_FACT_COLUMNS,
                               STAGED_COLUMNS)
from orderstar.sources.tables import facts_as_text, facts_as_variant

STORED_SEQ = ""  # sorts before every file's order key

# Columns of a written batch row: the fact columns with business ids for keys.
BATCH_COLUMNS = ["order_id", "client_id", "product_id", "quantity", "unit_price", "order_date",
                 "delivery_date", "status", "region", "sales_rep", "operational_data"]


class Replay:
    """Outcome of replaying every file; each part is built only when used.

    ``batch_rows`` are the rows the loads write (typed, business ids, JSON as
    canonical text, with their file and file order); ``stored`` the facts
    before the replay (keys, JSON as canonical text).  Reports that need no
    surrogate keys read these two and skip the dimension work.
    """

    def __init__(self, kept: DataFrame, typed_rows: Callable[[DataFrame], DataFrame], stored: DataFrame,
                 clients0: DataFrame, products0: DataFrame, ok_rows: DataFrame, outcomes: DataFrame,
                 rejects: DataFrame | None, scratch: str | None):
        self.kept = kept
        self.typed_rows = typed_rows
        self.typed = typed_rows(kept)
        self.stored = stored
        self.clients0 = clients0
        self.products0 = products0
        self.ok_rows = ok_rows
        self.outcomes = outcomes
        self.rejects = rejects
        self.scratch = scratch

    @cached_property
    def batch_rows(self) -> DataFrame:
        return self.typed if self.scratch is None else _written(self.typed, f"{self.scratch}/batch_rows")

    def versions_of(self, orders: DataFrame) -> DataFrame:
        """The batch rows of ``orders`` (order_id) alone; no others are cleaned."""
        return self.typed_rows(self.kept.join(orders, "order_id", "left_semi"))

    @cached_property
    def file_log(self) -> DataFrame:
        """Per file: its outcome, and how many rows it wrote and set aside."""
        written = self.batch_rows.groupBy("export_file").agg(F.count("*").alias("_written"))
        failed = F.col("error_message").isNotNull()
        return self.outcomes.join(written, "export_file", "left").select(
            F.col("export_file").alias("batch_id"),
            F.when(failed, "FAILURE").otherwise("SUCCESS").alias("status"),
            F.when(failed, F.lit(None)).otherwise(F.coalesce("_written", F.lit(0))).cast("bigint")
            .alias("rows_processed"),
            "error_message",
            F.when(failed, F.lit(None)).otherwise(F.coalesce("rows_rejected", F.lit(0))).cast("bigint")
            .alias("rows_rejected"),
            file_order_key("export_file").alias("seq"))

    @cached_property
    def clients(self) -> DataFrame:
        return _grow(self.clients0, self.ok_rows, CLIENT)

    @cached_property
    def products(self) -> DataFrame:
        return _grow(self.products0, self.ok_rows, PRODUCT)

    @cached_property
    def facts(self) -> DataFrame:
        """Final facts: first immutable values, last mutable values per order (JSON as text).

        Orders are put together before the keys of new ones are looked up, so an order is joined once
        and not with each of its versions.  Versions are dealt out by order first: texts are aggregated by
        sorting, and a task would otherwise sort all it reads, which is many times its size on disk.
        """
        ids = ["client_id", "product_id"]
        immutable = [c for c in IMMUTABLE_FACT_COLUMNS if c not in ("client_key", "product_key")]
        cols = ["order_id", "client_key", "product_key", *ids, *immutable, *MUTABLE_FACT_COLUMNS, "seq"]
        stored = self.stored.withColumns({**{c: F.lit(None).cast("string") for c in ids}, "seq": F.lit(STORED_SEQ)})
        batch = self.batch_rows.withColumns({c: F.lit(None).cast("bigint") for c in ("client_key", "product_key")})
        orders = (stored.select(*cols).unionByName(batch.select(*cols)).repartition("order_id").groupBy("order_id")
                  .agg(F.min_by(F.struct("client_key", "product_key", *ids, *immutable), "seq").alias("_first"),
                       F.max_by(F.struct(*MUTABLE_FACT_COLUMNS), "seq").alias("_last"))
                  .select("order_id", "_first.*", "_last.*"))
        for members, key, id_col in ((self.clients, "client_key", "client_id"),
                                     (self.products, "product_key", "product_id")):
            keys = members.groupBy(id_col).agg(F.min(key).alias("_key"))
            orders = (join_members(orders, keys, id_col, "left", counted=self.batch_rows)
                      .withColumn(key, F.coalesce(key, "_key")).drop("_key"))
        return orders.select(*FACT_COLUMNS)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written once to ``path``, packed tightly as they are read only a few times."""
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _member_first_names(ok_rows: DataFrame, spec: tuple) -> DataFrame:
    """Per id: the name it gets in the first file (by file order) that holds it."""
    _, id_col, name_col, placeholder = spec
    per_file = (ok_rows.where(F.col(id_col).isNotNull())
                .groupBy(id_col, "export_file").agg(F.min(name_col).alias("_name")))
    return (per_file.groupBy(id_col)
            .agg(F.min_by(F.coalesce("_name", F.lit(placeholder)), file_order_key("export_file"))
                 .alias(name_col)))


def _new_members(stored: DataFrame, ok_rows: DataFrame, spec: tuple) -> DataFrame:
    return _member_first_names(ok_rows, spec).join(stored.select(spec[1]), spec[1], "left_anti")


def kept_names(stored: DataFrame, ok_rows: DataFrame, spec: tuple) -> DataFrame:
    """(id, kept_name) of the dimension after the replay, without numbering its new members."""
    _, id_col, name_col, _ = spec
    return (stored.select(id_col, name_col).unionByName(_new_members(stored, ok_rows, spec).select(id_col, name_col))
            .toDF("id", "kept_name"))


def _grow(stored: DataFrame, ok_rows: DataFrame, spec: tuple) -> DataFrame:
    key_col, id_col, name_col, _ = spec
    fresh = _new_members(stored, ok_rows, spec)
    keyed, _ = assign_keys(fresh, id_col, key_col, max_key(stored, key_col))
    return stored.select(key_col, id_col, name_col).unionByName(keyed.select(key_col, id_col, name_col))


def replay(staging: DataFrame, clients0: DataFrame, products0: DataFrame, facts0: DataFrame,
           policy: str = "fail", date_order: str = "DMY", scratch: str | None = None,
           with_json: bool = True) -> Replay:
    """Final dimensions, facts and per-file outcomes of loading every file in order.

    ``facts0`` holds operational JSON as text.  ``policy`` is ``fail`` (a file
    with a violation changes nothing) or ``quarantine`` (violating rows are
    set aside and the rest of the file loads).  With ``scratch`` (a new
    folder), the ruled rows and the written batch rows are materialized there
    once, so the later steps re-read them instead of recomputing the window.
    A report that uses no operational JSON replays without it (``with_json``).
    """
    staged = null_tokens(staging.select(*STAGED_COLUMNS))
    if not with_json:
        staged = without_json(staged)
    ruled = rule_columns(staged).withColumn("_bad", F.size("rules") > 0)
    if scratch:
        ruled = _written(ruled, f"{scratch}/ruled")
        staged = ruled.select(*STAGED_COLUMNS)
    rejects = None
    if policy == "fail":
        bad = (ruled.where("_bad").groupBy("export_file")
               .agg(F.count("*").alias("_n"), F.array_join(F.array_sort(F.array_distinct(
                   F.flatten(F.collect_set("rules")))), ",").alias("_rules")))
        ok = ruled.join(bad.select("export_file"), "export_file", "left_anti")
        kept = ok.where("_kept").select(*STAGED_COLUMNS)
        ok_rows = ok.select(*STAGED_COLUMNS)
        failures = bad.select("export_file", F.concat(
            F.lit("constraint violations ("), "_rules", F.lit(") on "),
            F.col("_n").cast("string"), F.lit(" row(s)")).alias("error_message"))
        n_rejected = None
    elif policy == "quarantine":
        # the raw row, as delivered, beside the rules it breaks
        rejects = (staging.select(*STAGED_COLUMNS)
                   .join(ruled.where("_bad").select("export_file", "line_no",
                                                    F.array_join("rules", ",").alias("rule")),
                         ["export_file", "line_no"])
                   .select("export_file", "line_no", "rule",
                           *[c for c in STAGED_COLUMNS if c not in ("export_file", "line_no")]))
        ok_rows = ruled.where(~F.col("_bad")).select(*STAGED_COLUMNS)
        kept = dedup_orders(ok_rows)
        failures = None
        n_rejected = ruled.where("_bad").groupBy("export_file").agg(F.count("*").alias("rows_rejected"))
    else:
        raise ValueError(f"unknown policy {policy!r}")

    def typed_rows(rows: DataFrame) -> DataFrame:
        cleaned = clean_staged_rows(rows, date_order=date_order, json_as_text=True)
        typed = cleaned.select(*BATCH_COLUMNS, "export_file", file_order_key("export_file").alias("seq"))
        return typed if with_json else without_json(typed)

    stored = facts_as_text(facts_as_variant(facts0))

    outcomes = staged.select("export_file").distinct()
    if failures is not None:
        outcomes = outcomes.join(failures, "export_file", "left")
    else:
        outcomes = outcomes.withColumn("error_message", F.lit(None).cast("string"))
    if n_rejected is not None:
        outcomes = outcomes.join(n_rejected, "export_file", "left")
    else:
        outcomes = outcomes.withColumn("rows_rejected", F.lit(None).cast("bigint"))
    return Replay(kept, typed_rows, stored, clients0, products0, ok_rows, outcomes, rejects, scratch)


def write_tables(store: StarStore, run: Run, result: Replay) -> list[tuple[str, str, str]]:
    """Write a replay's dimensions and fact months into ``run``; the manifest entries that would commit them."""
    store.write_dim(run, "client_dim", result.clients)
    store.write_dim(run, "product_dim", result.products)
    store.write_fact_months(run, facts_as_variant(result.facts, canonical=True))
    facts = store.spark.read.schema(FACT_SCHEMA).parquet(f"{run.path}/order_facts")
    months = [r["m"] for r in facts.select(F.coalesce(month_part(), F.lit(NULL_PART)).alias("m"))
              .distinct().collect()]
    return [("client_dim", "", run.run_id), ("product_dim", "", run.run_id),
            *[("order_facts", m, run.run_id) for m in months]]


def write_replay(store: StarStore, result: Replay, label: str = "backfill",
                 staging: DataFrame | None = None) -> str:
    """Persist a replay as one committed run: dimensions, fact months, rejects, log rows.

    ``staging`` becomes the staging table of the run; without it the run has none.
    """
    run = store.new_run(label)
    entries = write_tables(store, run, result)
    if result.rejects is not None:
        result.rejects.write.mode("overwrite").parquet(f"{run.path}/rejects")
    if staging is not None:
        staging.select(*STAGED_COLUMNS).write.parquet(f"{run.path}/staging")
        entries.append(("staging", "", run.run_id))
    manifest = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(p).alias("part"),
                                  F.lit(r).alias("run_id")) for t, p, r in entries])
    # one outcome row per file, in replay order; the last successful row commits the run
    ordered = result.file_log.select(
        "*", F.row_number().over(Window.orderBy("seq")).alias("_seq"),
        F.max(F.when(F.col("status") == "SUCCESS", F.col("seq"))).over(Window.partitionBy()).alias("_last"))
    log = ordered.select(
        "_seq", "status", "rows_processed", "error_message", "batch_id",
        F.when(F.col("status") == "SUCCESS", F.lit(run.run_id)).alias("run_id"), "rows_rejected",
        F.when(F.col("seq") == F.col("_last"), manifest).alias("manifest"))
    if not result.file_log.where(F.col("status") == "SUCCESS").take(1):
        # no file loaded: commit the starting state the run carries forward
        store.append_log([{"status": "SUCCESS", "run_id": run.run_id, "batch_id": None,
                           "error_message": None, "manifest": entries}])
    store.append_log_frame(log)
    return run.run_id


def _mutable_versions(result: Replay) -> DataFrame:
    """Mutable values of every stored fact and written batch row, with file and order.

    A SHA-256 digest stands for the operational JSON: both sides are canonical
    text, so digests are equal when the parsed JSON is, and are shorter to move.
    The batch rows are read once here, so they are not written first.
    """
    stored = result.stored.withColumns({"export_file": F.lit(None).cast("string"), "seq": F.lit(STORED_SEQ)})
    json = F.unhex(F.sha2("operational_data", 256)).alias("operational_data")
    cols = [json if c == "operational_data" else c for c in MUTABLE_FACT_COLUMNS]
    return (stored.select("order_id", *cols, "export_file", "seq")
            .unionByName(result.typed.select("order_id", *cols, "export_file", "seq")))


def version_changes(versions: DataFrame) -> DataFrame:
    """Each written batch row with the order's mutable values before it (``_prev``,
    null when the order was new).  One window per order; an order has a
    handful of versions."""
    w = Window.partitionBy("order_id").orderBy("seq")
    return (versions.select("*", F.lag(F.struct(*MUTABLE_FACT_COLUMNS)).over(w).alias("_prev"))
            .where(F.col("export_file").isNotNull()))


def upsert_change_summary(result: Replay) -> DataFrame:
    """Per successfully loaded file: orders inserted, changed and left unchanged."""
    v = version_changes(_mutable_versions(result))
    new = F.col("_prev").isNull()
    same = F.lit(True)
    for c in MUTABLE_FACT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    per_file = v.groupBy("export_file").agg(
        F.count_if(new).alias("inserted"),
        F.count_if(~new & ~same).alias("changed"),
        F.count_if(~new & same).alias("unchanged"))
    loaded = result.outcomes.where("error_message IS NULL").select("export_file")
    return (loaded.join(per_file, "export_file", "left")
            .select("export_file", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("inserted", "changed", "unchanged")]))


def facts_with_business_ids(result: Replay) -> DataFrame:
    """The facts before the replay, with client and product ids beside their keys."""
    return (result.stored
            .join(result.clients0.select("client_key", "client_id"), "client_key", "left")
            .join(result.products0.select("product_key", "product_id"), "product_key", "left"))


def monthly_revenue_restatement(result: Replay) -> DataFrame:
    """Per order month: orders and revenue when the month closed, and in the end.

    An order keeps its first order date, so its month is known from its first
    version; the closing values are those of its last version in a file dated
    within that month or before.  One shuffle by order id serves both the window
    and the aggregate.
    """
    cols = ["order_id", "quantity", "unit_price", "order_date", "seq"]
    versions = (result.stored.withColumn("seq", F.lit(STORED_SEQ)).select(*cols)
                .unionByName(result.batch_rows.select(*cols)))
    first_date = F.first("order_date").over(Window.partitionBy("order_id").orderBy("seq"))
    closed = F.col("seq") < F.date_format(F.add_months("order_month", 1), "yyyyMMdd")
    amount = F.struct((F.col("quantity") * F.col("unit_price")).alias("revenue"))
    orders = (versions.withColumn("order_month", F.trunc(first_date, "MM"))
              .where(F.col("order_month").isNotNull())
              .groupBy("order_id", "order_month")
              .agg(F.max_by(amount, F.when(closed, F.col("seq"))).alias("_closing"),
                   F.max_by(amount, "seq").alias("_final")))
    return orders.groupBy("order_month").agg(
        F.count("_closing").alias("closing_orders"),
        F.sum("_closing.revenue").cast("decimal(31,2)").alias("closing_revenue"),
        F.count("_final").alias("final_orders"),
        F.sum("_final.revenue").cast("decimal(31,2)").alias("final_revenue"))


# Columns an order keeps from its first version, with business ids for keys.
FIRST_WINS = ["client_id", "product_id", "order_date", "region", "sales_rep"]


def late_file_impact(result: Replay, manifest: DataFrame) -> DataFrame:
    """Orders of late files that end up different when files load as they arrived.

    Whether a file fails does not depend on the others, so both loads write the
    same rows and differ only in which version is first and which is last: one
    aggregate per order answers both.  Only orders that a late file writes can be
    listed, so only their versions are cleaned and compared.  A file arrives with
    its first delivery; one the manifest lacks, at six on the day in its name.
    """
    late = (result.kept.select("export_file", "order_id")
            .join(late_arrivals(manifest).select("export_file"), "export_file", "left_semi"))
    touched = late.select("order_id").distinct()
    arrivals = manifest.groupBy("export_file").agg(F.min("arrived_at").cast("timestamp").alias("_listed"))
    expected = F.to_timestamp(F.concat(F.date_format(file_day("export_file"), "yyyy-MM-dd"), F.lit(" 06:00:00")))
    cols = ["order_id", *FIRST_WINS, *MUTABLE_FACT_COLUMNS, "seq", "arrival"]
    rows = (result.versions_of(touched).join(arrivals, "export_file", "left")
            .withColumn("arrival", F.struct(F.coalesce("_listed", expected).alias("at"), "seq")))
    stored = (facts_with_business_ids(result).join(touched, "order_id", "left_semi").withColumn("seq", F.lit(STORED_SEQ))
              .withColumn("arrival", F.struct(F.lit(None).cast("timestamp").alias("at"), "seq")))
    first, last = F.struct(*FIRST_WINS), F.struct(*MUTABLE_FACT_COLUMNS)
    orders = (stored.select(*cols).unionByName(rows.select(*cols)).repartition("order_id").groupBy("order_id")
              .agg(F.min_by(first, "seq").alias("_first"), F.min_by(first, "arrival").alias("_first_arrived"),
                   F.max_by(last, "seq").alias("_last"), F.max_by(last, "arrival").alias("_last_arrived")))
    groups = {c: "_first" for c in FIRST_WINS} | {c: "_last" for c in MUTABLE_FACT_COLUMNS}
    changed = orders.select("order_id", F.array_compact(F.array(*[
        F.when(~F.col(f"{groups[c]}.{c}").eqNullSafe(F.col(f"{groups[c]}_arrived.{c}")), F.lit(c))
        for c in sorted(groups)])).alias("changed_fields")).where(F.size("changed_fields") > 0)
    return late.join(changed, "order_id").select("export_file", "order_id", "changed_fields")


def immutable_field_conflicts(result: Replay) -> DataFrame:
    """Written batch rows of known orders whose never-updated fields disagree with the stored order."""
    stored = (facts_with_business_ids(result)
              .select("order_id", *FIRST_WINS, F.lit(None).cast("string").alias("export_file"),
                      F.lit(STORED_SEQ).alias("seq")))
    ids = stored.unionByName(result.batch_rows.select("order_id", *FIRST_WINS, "export_file", "seq"))
    w = Window.partitionBy("order_id").orderBy("seq")
    wf = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(F.struct(*FIRST_WINS)).over(wf)
    v = (ids.select("*", first.alias("_stored"), F.row_number().over(w).alias("_rn"))
         .where(F.col("export_file").isNotNull() & (F.col("_rn") > 1)))

    def text(c):
        return F.date_format(c, "yyyy-MM-dd") if c.endswith("order_date") else F.col(c)

    diffs = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"_stored.{f}")),
               F.struct(F.lit(f).alias("field"), text(f"_stored.{f}").alias("stored_value"),
                        text(f).alias("incoming_value")))
        for f in FIRST_WINS])
    return (v.select("order_id", "export_file", F.explode(F.array_compact(diffs)).alias("d"))
            .select("order_id", "export_file", "d.field", "d.stored_value", "d.incoming_value"))
