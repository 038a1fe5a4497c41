"""Jobs over a folder of stored tables, one function per report or load.

Every job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
tables put them in a new folder under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.config import apply_session_settings, new_work_dir
from orderstar.functions.registry import register_cleaning_functions
from orderstar.operators import (analytics, approx, cleaning, dedup, drift, history, identity, json_shapes, models,
                                 operations, outliers, quality, retention, sampling, typos, volume)
from orderstar.operators.constraints import constraint_violations as _violations
from orderstar.operators.constraints import rejects_summary as _rejects_summary
from orderstar.operators.dimensions import (CLIENT, PRODUCT, assign_keys, first_file_names,
                                            grow_dimension, max_key, new_members, resolve_keys)
from orderstar.operators.dimensions import client_name_scd1 as _scd1
from orderstar.operators.files import file_day
from orderstar.plans import backfill as _bf
from orderstar.plans.backfill import replay, write_replay
from orderstar.plans.compaction import compact_fact_months
from orderstar.plans.daily import daily_load as _daily_load
from orderstar.plans.daily import facts_with_ids, upsert_file
from orderstar.plans.initial import initial_load as load_from_lines
from orderstar.plans.outcomes import staged_row_outcomes as _row_outcomes
from orderstar.plans.store import StarStore
from orderstar.plans.withdrawal import largest_loaded_file, withdraw_file
from orderstar.schemas import FACT_COLUMNS, ORDER_OUTPUT_COLUMNS
from orderstar.sources import export_text
from orderstar.sources.tables import facts_as_text, facts_as_variant, read_staging, read_table

def _session(spark: SparkSession) -> SparkSession:
    apply_session_settings(spark)
    return spark


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with missing-value tokens nulled."""
    return cleaning.null_tokens(read_staging(_session(spark), folder))


def view(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics view over the stored facts and dimensions."""
    _session(spark)
    return analytics.orders_analytics(read_table(spark, folder, "order_facts"),
                                      read_table(spark, folder, "client_dim"),
                                      read_table(spark, folder, "product_dim"))


# ---- staging and cleaning ------------------------------------------------
def null_tokens(spark, folder):
    """Staged rows with whole-cell missing-value tokens turned into nulls."""
    return staged(spark, folder)


def clean_numbers(spark, folder):
    """Quantity and unit price parsed the loader's way, with validity flags."""
    return cleaning.clean_numbers(staged(spark, folder))


def clean_dates(spark, folder):
    """Order and delivery dates parsed day-first; null when not a real date."""
    return cleaning.clean_dates(staged(spark, folder))


def repair_operational_json(spark, folder):
    """Operational JSON repaired and validated, as text; unrepairable input as an error object."""
    return cleaning.repair_operational_json(staged(spark, folder))


def clean_staged_rows(spark, folder):
    """Every staged row as a typed order row."""
    return cleaning.clean_staged_rows(staged(spark, folder))


def flatten_operational_json(spark, folder):
    """All eight leaves of the stored operational JSON as typed columns."""
    _session(spark)
    facts = read_table(spark, folder, "order_facts")
    return cleaning.flatten_operational_json(facts.select("order_id", "operational_data")).drop("operational_data")


def json_shape_inventory(spark, folder):
    """Every path and type in the operational JSON, with the files that first and last had it."""
    return json_shapes.json_shape_inventory(staged(spark, folder))


def json_salvage(spark, folder):
    """Complete fields recovered from operational JSON that cannot be repaired."""
    return cleaning.json_salvage(staged(spark, folder))


def dedup_orders(spark, folder):
    """One staged row per order and export file, chosen by a fixed tie-break."""
    return dedup.dedup_orders(staged(spark, folder))


def constraint_violations(spark, folder):
    """Staged rows that break a load constraint, with the rule, per file."""
    return _violations(staged(spark, folder))


def rejects_summary(spark, folder):
    """Per export file and rule, the rows a quarantine would set aside."""
    return _rejects_summary(staged(spark, folder))


# ---- dimensions and keys -------------------------------------------------
def _grown_dimension(spark, folder, table: str, spec: tuple) -> DataFrame:
    """The dimension grown from all staged rows, written to a new folder (never over its source)."""
    grown, _ = grow_dimension(read_table(spark, folder, table), staged(spark, folder), spec)
    out = f"{new_work_dir(spark, table)}/{table}"
    grown.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def client_dim_load(spark, folder):
    """The client dimension grown from all staged rows (insert-only)."""
    return _grown_dimension(spark, folder, "client_dim", CLIENT)


def product_dim_load(spark, folder):
    """The product dimension grown from all staged rows (insert-only)."""
    return _grown_dimension(spark, folder, "product_dim", PRODUCT)


def assign_surrogate_keys(spark, folder):
    """New client ids with keys above the stored maximum, in id order."""
    dim = read_table(spark, folder, "client_dim")
    fresh = new_members(dim, staged(spark, folder), CLIENT).select("client_id")
    keys, _ = assign_keys(fresh, "client_id", "client_key", max_key(dim, "client_key"))
    return keys.select("client_id", "client_key")


def resolve_surrogate_keys(spark, folder):
    """Staged rows with business ids swapped for dimension keys."""
    rows = staged(spark, folder)
    return resolve_keys(rows, read_table(spark, folder, "client_dim"),
                        read_table(spark, folder, "product_dim")).select(
        "export_file", "line_no", "order_id", "client_key", "product_key")


def client_first_seen(spark, folder):
    """For each client missing from the dimension, the file that first brings it and its name."""
    dim = read_table(spark, folder, "client_dim")
    firsts = first_file_names(staged(spark, folder), CLIENT)
    return firsts.join(dim.select("client_id"), "client_id", "left_anti")


# ---- analytics view and reports -------------------------------------------
def orders_analytics(spark, folder):
    """The flat analytics view, also registered for SQL as vw_orders_analytics."""
    return analytics.register_view(view(spark, folder))


def top_products(spark, folder):
    """The five product names with most revenue, null revenue first."""
    return analytics.top_products(view(spark, folder))


def revenue_by_region(spark, folder):
    """Revenue per region, rounded to cents."""
    return analytics.revenue_by_region(view(spark, folder))


def orders_by_platform(spark, folder):
    """Orders per device platform."""
    return analytics.orders_by_platform(view(spark, folder))


def international_share(spark, folder):
    """Orders and share per international flag."""
    return analytics.international_share(view(spark, folder))


def revenue_by_sales_rep(spark, folder):
    """Revenue per sales rep, rounded to cents."""
    return analytics.revenue_by_sales_rep(view(spark, folder))


def orders_by_shipping_method(spark, folder):
    """Orders per shipping method."""
    return analytics.orders_by_shipping_method(view(spark, folder))


def revenue_by_client(spark, folder):
    """Orders, revenue and units per client."""
    return analytics.revenue_by_client(view(spark, folder))


def revenue_by_product(spark, folder):
    """Orders, units and revenue per product id."""
    return analytics.revenue_by_product(view(spark, folder))


def monthly_revenue_by_region(spark, folder):
    """Orders and revenue per order month and region."""
    return analytics.monthly_revenue_by_region(view(spark, folder))


def revenue_rollup_region_rep(spark, folder):
    """Revenue by region and rep with region subtotals and a grand total."""
    return analytics.revenue_rollup_region_rep(view(spark, folder))


def delivery_lead_time(spark, folder):
    """Lead-time count, mean, median and maximum per region and shipping method."""
    return analytics.delivery_lead_time(view(spark, folder))


def client_activity(spark, folder):
    """First and last order, active months, orders and revenue per client."""
    return analytics.client_activity(view(spark, folder))


def monthly_active_clients(spark, folder):
    """Distinct ordering clients per order month."""
    return analytics.monthly_active_clients(view(spark, folder))


def client_retention(spark, folder):
    """New, kept, returned and lost clients of each month."""
    return retention.client_retention(view(spark, folder))


def international_share_by_region(spark, folder):
    """Share of international orders within each region."""
    return analytics.international_share_by_region(view(spark, folder))


def rep_region_matrix(spark, folder):
    """Revenue per sales rep (rows) and region (columns)."""
    return analytics.rep_region_matrix(view(spark, folder))


# ---- loads ---------------------------------------------------------------
def seeded_store(spark: SparkSession, folder: str, label: str) -> StarStore:
    """A new store holding the stored dimensions and facts of ``folder``."""
    store = StarStore(_session(spark), new_work_dir(spark, label))
    store.seed(read_table(spark, folder, "client_dim"), read_table(spark, folder, "product_dim"),
               facts_as_variant(read_table(spark, folder, "order_facts")))
    return store


def largest_file(rows: DataFrame) -> str | None:
    """The export file with the most staged rows, ties to the smallest name; none without rows."""
    top = (rows.groupBy("export_file").count()
           .orderBy(F.col("count").desc(), F.col("export_file").asc()).limit(1).collect())
    return top[0]["export_file"] if top else None


def daily_load(spark, folder, export_file: str | None = None, on_error: str = "fail"):
    """Load one export file (default: the one with most staged rows) into a new store; the facts afterwards."""
    store = seeded_store(spark, folder, "daily_load")
    raw = read_staging(spark, folder)
    export_file = export_file or largest_file(raw)
    if export_file is not None:
        _daily_load(store, raw.where(F.col("export_file") == export_file), export_file, on_error)
    return facts_with_ids(store)


def fact_upsert(spark, folder, export_file: str | None = None):
    """The stored facts after merging one file's orders of known clients and products (JSON as text)."""
    store = seeded_store(spark, folder, "fact_upsert")
    raw = read_staging(spark, folder)
    export_file = export_file or largest_file(raw)
    if export_file is not None:
        upsert_file(store, raw.where(F.col("export_file") == export_file), export_file)
    return facts_as_text(store.facts())


def backfill_store(spark, folder, policy: str = "fail") -> StarStore:
    """A new store holding the star schema after replaying every staged file."""
    return _backfill(spark, folder, policy, "backfill")


def view_of(store: StarStore) -> DataFrame:
    """The analytics view over the committed tables of a store."""
    manifest = store.manifest()
    return analytics.orders_analytics(store.facts(manifest=manifest), store.clients(manifest),
                                      store.products(manifest), json_is_text=False)


def revenue_by_region_of(store: StarStore) -> DataFrame:
    """Revenue by region over the committed tables of a store."""
    return analytics.revenue_by_region(view_of(store))


def _backfill(spark, folder, policy: str, label: str) -> StarStore:
    _session(spark)
    store = StarStore(spark, new_work_dir(spark, label))
    result = replay(read_staging(spark, folder), read_table(spark, folder, "client_dim"),
                    read_table(spark, folder, "product_dim"), read_table(spark, folder, "order_facts"),
                    policy=policy, scratch=f"{store.root}/scratch")
    write_replay(store, result, label)
    return store


def history_backfill(spark, folder):
    """Facts after replaying every staged file in date order onto the stored star schema."""
    return facts_with_ids(_backfill(spark, folder, "fail", "backfill")).select(*ORDER_OUTPUT_COLUMNS)


def withdraw_export_file(spark, folder, export_file=None):
    """Facts after the backfill once one file (by default the largest that loaded) is taken back."""
    store = _backfill(spark, folder, "fail", "withdrawal")
    staging = read_staging(spark, folder)
    export_file = export_file or largest_loaded_file(store, staging)
    if export_file is not None:
        withdraw_file(store, export_file, staging, *[read_table(spark, folder, t) for t in
                                                     ("client_dim", "product_dim", "order_facts")],
                      scratch=new_work_dir(spark, "remaining-files"))
    return facts_with_ids(store).select(*ORDER_OUTPUT_COLUMNS)


def strict_view_failures(spark, folder):
    """JSON values of the facts after the backfill that the strict analytics view rejects."""
    return cleaning.strict_view_failures(_backfill(spark, folder, "fail", "strict").facts(), is_text=False)


def quarantine_load(spark, folder):
    """The backfill under the quarantine policy: violating rows set aside, the rest loads."""
    return facts_with_ids(_backfill(spark, folder, "quarantine", "quarantine")).select(*ORDER_OUTPUT_COLUMNS)


def run_log_append(spark, folder):
    """The run log the backfill writes: one outcome per export file."""
    store = _backfill(spark, folder, "fail", "backfill")
    return (store.log().where(F.col("batch_id").isNotNull())
            .select("batch_id", "status", "rows_processed",
                    F.col("error_message").isNotNull().alias("has_error")))


def initial_load(spark, folder):
    """Create the empty star schema, load every raw export file into it, and return the analytics view."""
    store = StarStore(_session(spark), new_work_dir(spark, "initial"))
    load_from_lines(store, read_table(spark, folder, "export_lines"))
    return view_of(store)


def _replay(spark, folder, policy="fail", scratch=None, with_json=True):
    _session(spark)
    return replay(read_staging(spark, folder), read_table(spark, folder, "client_dim"),
                  read_table(spark, folder, "product_dim"), read_table(spark, folder, "order_facts"),
                  policy=policy, scratch=scratch, with_json=with_json)


def upsert_change_summary(spark, folder):
    """Per loaded file of the backfill: orders inserted, changed and unchanged."""
    return _bf.upsert_change_summary(_replay(spark, folder, scratch=new_work_dir(spark, "changes")))


def immutable_field_conflicts(spark, folder):
    """Batch rows that disagree with the stored order on fields the upsert never changes."""
    return _bf.immutable_field_conflicts(_replay(spark, folder, scratch=new_work_dir(spark, "conflicts"), with_json=False))


def monthly_revenue_restatement(spark, folder):
    """Per order month: orders and revenue as known when it closed, and after all files."""
    return _bf.monthly_revenue_restatement(_replay(spark, folder, scratch=new_work_dir(spark, "restatement"), with_json=False))


def late_file_impact(spark, folder):
    """Orders of late files that differ between loading files as they arrived and in date order."""
    return _bf.late_file_impact(_replay(spark, folder, scratch=new_work_dir(spark, "late_files")),
                                read_table(spark, folder, "export_files"))


def stale_open_orders(spark, folder, days: int = 30):
    """Orders still pending or confirmed a month after their order date, after the backfill."""
    store = _backfill(spark, folder, "fail", "stale")
    as_of = read_staging(spark, folder).agg(F.max(file_day("export_file")).alias("as_of"))
    facts = facts_with_ids(store)
    open_days = F.datediff(F.col("as_of"), F.col("order_date"))
    # as_of is a single aggregated row joined on a constant key
    return (facts.withColumn("_k", F.lit(0))
            .join(F.broadcast(as_of.withColumn("_k", F.lit(0))), "_k")
            .where(F.col("status").isin("pending", "confirmed") & F.col("order_date").isNotNull()
                   & (open_days >= days))
            .select("order_id", "client_id", "status", "order_date", open_days.alias("days_open")))


# ---- raw exports -----------------------------------------------------------
def ingest_export(spark, folder):
    """Stage raw export lines; quarantined lines are written beside the staged rows."""
    _session(spark)
    lines = read_table(spark, folder, "export_lines")
    rows, quarantine = export_text.stage_export_lines(lines)
    out = new_work_dir(spark, "ingest")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows.write.mode("overwrite").parquet(f"{out}/staging")
    staged_rows = spark.read.parquet(f"{out}/staging")
    (staged_rows.groupBy("export_file").agg(F.count("*").alias("staged_rows"))
     .write.mode("overwrite").parquet(f"{out}/staged_counts"))
    return staged_rows


def parse_export_lines(spark, folder):
    """Raw export lines split into fields with CSV quoting rules."""
    _session(spark)
    return export_text.parse_export_lines(read_table(spark, folder, "export_lines"))


def export_header_check(spark, folder):
    """Per raw export file: byte-order mark, CRLF endings, exact header, line count."""
    _session(spark)
    return export_text.header_checks(read_table(spark, folder, "export_lines"))


# ---- quality -----------------------------------------------------------------
def id_format_violations(spark, folder):
    """Staged ids that break their documented patterns."""
    return quality.id_format_violations(staged(spark, folder))


def status_vocabulary(spark, folder):
    """Staged status values after lower-casing, with row and order counts."""
    return quality.status_vocabulary(staged(spark, folder))


def name_conflicts(spark, folder):
    """Client and product ids that arrive with more than one name."""
    return quality.name_conflicts(staged(spark, folder))


def orphan_facts(spark, folder):
    """Facts whose client or product key is missing from its dimension."""
    _session(spark)
    return quality.orphan_facts(read_table(spark, folder, "order_facts"),
                                read_table(spark, folder, "client_dim"),
                                read_table(spark, folder, "product_dim"))


def duplicate_keys(spark, folder):
    """Repeated business or surrogate keys in the stored tables."""
    _session(spark)
    return quality.duplicate_keys({
        "client_dim": (read_table(spark, folder, "client_dim"), ["client_key", "client_id"]),
        "product_dim": (read_table(spark, folder, "product_dim"), ["product_key", "product_id"]),
        "order_facts": (read_table(spark, folder, "order_facts"), ["order_id"]),
    })


def quality_profile(spark, folder):
    """Counts of each data-quality issue over all staged rows."""
    return quality.quality_profile(staged(spark, folder))


def file_quality_scorecard(spark, folder):
    """Per export file: the dirt the loader meets and whether the file fails."""
    return quality.file_quality_scorecard(read_staging(_session(spark), folder))


def delivery_drift(spark, folder):
    """How far each file's quantities, prices and lead times lie from what its desk sent before."""
    return drift.delivery_drift(staged(spark, folder))


def volume_level_shifts(spark, folder):
    """Per desk: the successive levels of its files' sizes."""
    return volume.volume_level_shifts(read_staging(_session(spark), folder))


def staged_row_outcomes(spark, folder):
    """For every staged row: whether it shaped a stored order, was overwritten, or was dropped, and why."""
    return _row_outcomes(read_staging(_session(spark), folder))


def load_counts(spark, folder):
    """Per export file: staged rows, rows with both ids, rows the upsert writes."""
    return quality.load_counts(staged(spark, folder))


# ---- run log and manifest -----------------------------------------------------
def load_health(spark, folder):
    """Daily summary of load runs from the run log."""
    return operations.load_health(read_table(_session(spark), folder, "run_log"))


def missing_batches(spark, folder):
    """Per desk, days without a successful load between its first and last."""
    return operations.missing_batches(read_table(_session(spark), folder, "run_log"))


def unresolved_failures(spark, folder):
    """Batches whose latest run failed."""
    return operations.unresolved_failures(read_table(_session(spark), folder, "run_log"))


def redelivered_files(spark, folder):
    """Export files delivered more than once."""
    return operations.redelivered_files(read_table(_session(spark), folder, "export_files"))


def late_arrivals(spark, folder):
    """Export files that arrived after their export day."""
    return operations.late_arrivals(read_table(_session(spark), folder, "export_files"))


def manifest_reconciliation(spark, folder):
    """Announced versus received export files and their row counts."""
    _session(spark)
    return operations.manifest_reconciliation(read_table(spark, folder, "export_files"),
                                              read_staging(spark, folder),
                                              read_table(spark, folder, "export_lines"))


# ---- order history -------------------------------------------------------------
def order_status_history(spark, folder):
    """Type-2 history of each order across export files."""
    return history.order_status_history(staged(spark, folder))


def daily_status_snapshot(spark, folder):
    """Per day and status: how many orders stood in it, and their value."""
    return history.daily_status_snapshot(history.order_status_history(staged(spark, folder)))


def dimension_name_history(spark, folder):
    """Type-2 history of client and product names, beside the name the dimension keeps."""
    rows, parts = staged(spark, folder), []
    result = _replay(spark, folder, scratch=new_work_dir(spark, "names"), with_json=False)
    for kind, spec, stored in (("client", CLIENT, result.clients0), ("product", PRODUCT, result.products0)):
        names = history.name_history(rows, kind, spec[1], spec[2])
        parts.append(names.join(_bf.kept_names(stored, result.ok_rows, spec), "id", "left"))
    return parts[0].unionByName(parts[1]).select("kind", "id", "version", "name", "first_file", "valid_from",
                                                 "valid_to", "is_current", "kept_name")


def status_regressions(spark, folder):
    """Consecutive order versions whose status moves backwards."""
    return history.status_regressions(history.order_status_history(staged(spark, folder)))


def price_change_audit(spark, folder):
    """Consecutive order versions whose price or quantity changes."""
    return history.price_change_audit(history.order_status_history(staged(spark, folder)))


def late_updates(spark, folder):
    """Order versions in files dated more than 30 days after the order date."""
    return history.late_updates(staged(spark, folder))


# ---- approximate, sampling, identity, outliers -----------------------------------
def approx_distinct_clients_by_region(spark, folder):
    """Approximate distinct ordering clients per region (HLL sketch)."""
    return approx.approx_distinct_clients_by_region(view(spark, folder))


def approx_lead_time_quantiles(spark, folder):
    """Approximate lead-time median, 90th and 99th percentiles per region."""
    return approx.approx_lead_time_quantiles(view(spark, folder))


def approx_top_clients(spark, folder):
    """Heavy-hitter clients by staged rows, from one pass of Misra-Gries summaries."""
    return approx.approx_top_clients(staged(spark, folder))


def approx_distinct_orders_by_month(spark, folder):
    """Approximate distinct orders per file month from per-file sketches."""
    return approx.approx_distinct_orders_by_month(staged(spark, folder))


def sampled_audit_rows(spark, folder, k: int = 20, seed: int = 7):
    """A seeded random sample of up to k staged rows per export file."""
    return sampling.sampled_audit_rows(read_staging(_session(spark), folder), k, seed)


def client_identity_resolution(spark, folder):
    """Clusters of client ids linked by normalized names and id spellings."""
    return identity.client_identity_resolution(read_table(spark, folder, "client_dim"),
                                               staged(spark, folder))


def merge_duplicate_clients(spark, folder):
    """Stored orders after merging the clients of one company, with the key each order had before.

    Writes the merged orders, the client dimension without the merged rows, and
    the merged keys with the key each now has, side by side in a new folder.
    """
    dim, out = read_table(spark, folder, "client_dim"), new_work_dir(spark, "merged_clients")
    identity.merged_client_keys(dim, client_identity_resolution(spark, folder)).write.parquet(f"{out}/merged_keys")
    merged = spark.read.parquet(f"{out}/merged_keys")
    dim.join(merged, "client_key", "left_anti").write.parquet(f"{out}/client_dim")
    (read_table(spark, folder, "order_facts").join(merged, "client_key", "left")
     .select("order_id", F.coalesce("kept_key", "client_key").alias("client_key"),
             F.col("client_key").alias("former_client_key"), *FACT_COLUMNS[2:])
     .write.parquet(f"{out}/order_facts"))
    return spark.read.parquet(f"{out}/order_facts")


def client_name_variants(spark, folder):
    """Client names that differ only in case, spacing or Unicode form."""
    return identity.client_name_variants(read_table(_session(spark), folder, "client_dim"),
                                         staged(spark, folder))


def misspelt_client_names(spark, folder):
    """Client names one typing error apart."""
    return typos.misspelt_client_names(staged(spark, folder))


def client_name_scd1(spark, folder):
    """Type-1 client dimension: each client takes its latest real staged name."""
    return _scd1(read_table(spark, folder, "client_dim"), staged(spark, folder))


def quantity_outliers(spark, folder):
    """Orders whose quantity exceeds ten times the product's median."""
    return outliers.quantity_outliers(view(spark, folder))


def price_outliers(spark, folder):
    """Orders whose price is over three times or under a third of the product's median."""
    return outliers.price_outliers(view(spark, folder))


# ---- models ------------------------------------------------------------------
def delivery_delay_model(spark, folder):
    """Lead-time model trained on delivered orders; predictions for open orders."""
    return models.delivery_delay_model(view(spark, folder))


def operational_field_imputation(spark, folder):
    """Fill shipping method and platform where the JSON is corrupted or missing.

    Known rows: stored facts with both fields.  Rows to fill: stored facts
    lacking them and staged rows whose JSON is missing or unrepairable.
    """
    v = view(spark, folder)
    known = v.where(F.col("shipping_method").isNotNull() & F.col("device_platform").isNotNull())
    stored_missing = v.where(F.col("shipping_method").isNull() | F.col("device_platform").isNull()).select(
        F.lit("order_facts").alias("source"), "order_id", F.lit(None).cast("string").alias("export_file"),
        F.lit(None).cast("int").alias("line_no"), "region", "sales_rep", "client_id", "product_id",
        "quantity", "shipping_method", "device_platform")
    parts = cleaning.with_parts(staged(spark, folder))
    staged_missing = (parts.where(cleaning.json_state_column().isin("missing", "corrupted"))
                      .select(F.lit("staging_orders").alias("source"), "order_id", "export_file", "line_no",
                              "region", "sales_rep", "client_id", "product_id",
                              cleaning.number_columns()["quantity"].alias("quantity"),
                              F.lit(None).cast("string").alias("shipping_method"),
                              F.lit(None).cast("string").alias("device_platform")))
    return models.impute_fields(known, stored_missing.unionByName(staged_missing))


# ---- tables and SQL ---------------------------------------------------------------
def fact_month_compaction(spark, folder):
    """The stored facts rewritten into fewer files per order month, rows unchanged."""
    store = seeded_store(spark, folder, "compaction")
    compact_fact_months(store)
    facts = store.facts()
    return facts_as_text(facts).withColumn("order_month", F.trunc("order_date", "MM"))


def init_star_schema(spark, folder):
    """Create the typed tables empty, fill them, and report what the store and its log hold."""
    store = StarStore(_session(spark), new_work_dir(spark, "init"))
    store.create()
    store.seed(read_table(spark, folder, "client_dim"), read_table(spark, folder, "product_dim"),
               facts_as_variant(read_table(spark, folder, "order_facts")), label="reset")
    manifest = store.manifest()
    sizes = [("staging", store.staging(manifest).count()),
             ("client_dim", store.clients(manifest).count()),
             ("product_dim", store.products(manifest).count()),
             ("order_facts", store.facts(manifest=manifest).count()),
             ("run_log", store.log().count())]
    return spark.createDataFrame(sizes, "table_name string, n_rows bigint")


def sql_cleaning_functions(spark, folder):
    """Clean staged dates and JSON through SQL functions registered in the session."""
    _session(spark)
    register_cleaning_functions(spark)
    read_staging(spark, folder).createOrReplaceTempView("staging_orders")
    return spark.sql(CLEAN_WITH_SQL_FUNCTIONS)


CLEAN_WITH_SQL_FUNCTIONS = """
SELECT export_file, line_no,
       clean_date(order_date) AS order_date,
       clean_date(delivery_date) AS delivery_date,
       clean_quantity(quantity) AS quantity,
       clean_price(unit_price) AS unit_price,
       to_json(fix_json(operational_data)) AS operational_data
FROM staging_orders
"""
