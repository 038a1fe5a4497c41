"""Fact-month compaction: fewer, larger files per order month, rows unchanged."""

from __future__ import annotations

import math

from orderstar.plans.store import StarStore, month_part

# Target rows per written file.
ROWS_PER_FILE = 1_000_000


def compact_fact_months(store: StarStore, months: list[str] | None = None) -> str:
    """Rewrite the committed fact months into a new run and commit it.

    Rows are range-partitioned on (month, order_id) so each task writes one
    contiguous slice: a month becomes a few large files instead of one per
    daily task.  The new files are complete before the manifest switches to
    them; the old ones stay readable until then.
    """
    manifest = store.manifest()
    parts = store.fact_parts(manifest)
    chosen = list(parts) if months is None else [m for m in months if m in parts]
    facts = store.facts(months=chosen, manifest=manifest)
    n_rows = facts.count()
    n_files = max(1, math.ceil(n_rows / ROWS_PER_FILE))
    run = store.new_run("compact")
    (facts.withColumn("order_month", month_part())
     .repartitionByRange(n_files, "order_month", "order_id")
     .sortWithinPartitions("order_month", "order_id")
     .write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("order_month").parquet(f"{run.path}/order_facts"))
    done = set(chosen)  # the manifest lists only months that hold rows
    entries = [(t, p, (run.run_id if t == "order_facts" and p in done else rid)) for t, p, rid in manifest]
    store.append_log([{"status": "SUCCESS", "run_id": run.run_id, "batch_id": None,
                       "rows_processed": n_rows, "error_message": None, "manifest": entries}])
    return run.run_id
