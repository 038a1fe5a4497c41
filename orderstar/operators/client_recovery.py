"""The likely client of staged rows that came without a client id.

Two things point to a client: other rows of the same order, and other rows with
the same client name.  How far each can be trusted is learned from the rows
whose client is known, each judged by the others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LIKELY = 0.9  # no client is proposed below this probability


def _client(c: str = "client_id"):
    """One spelling for the variants of an id."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+\z", ""))


def _name(c: str = "client_name"):
    return F.trim(F.lower(F.regexp_replace(c, r"[\s ]+", " ")))


def _pointers(known: DataFrame, key: str) -> DataFrame:
    """For each value of ``key``: the client that most of its rows name, how many do, and how many rows there are."""
    pairs = known.where(F.col(key).isNotNull()).groupBy(key, "client").agg(F.count("*").alias("n"))
    top = pairs.groupBy(key).agg(F.max(F.struct("n", "client")).alias("top"), F.sum("n").alias("total"))
    return top.select(key, F.struct(F.col("top.client").alias("client"), F.col("top.n").alias("n"), "total").alias(f"by_{key}"))


def _strength(by: str):
    """How well a pointer is supported, in a few steps; without the row itself, if its own client is known."""
    own = F.col("client").isNotNull().cast("int")
    total = F.col(f"{by}.total") - own
    agreeing = F.col(f"{by}.n") - F.coalesce((F.col(f"{by}.client") == F.col("client")).cast("int"), F.lit(0))
    share = agreeing / total
    return F.when((total > 0) & (agreeing > 0), F.concat_ws(
        "/", F.when(share == 1, "all").when(share >= 0.9, "most").when(share > 0.5, "half").otherwise("few"),
        F.when(total == 1, "1").when(total < 5, "2-4").otherwise("5+")))


def propose_clients(staged: DataFrame, clients: DataFrame) -> DataFrame:
    """``export_file, line_no, proposed_client_id, confidence`` for every token-nulled staged row without a client id.

    Both are null where no client is likely enough.  ``clients``, the client
    dimension, adds its names.  A proposed id is spelt as most rows spell it.
    """
    rows = staged.select("export_file", "line_no", _client().alias("client"), F.col("order_id").alias("order"), _name().alias("name"))
    members = clients.select(_client().alias("client"), F.lit(None).cast("string").alias("order"), _name().alias("name"))
    known = rows.where("client IS NOT NULL").select("client", "order", "name").unionByName(members)
    pointed = rows.join(_pointers(known, "order"), "order", "left").join(_pointers(known, "name"), "name", "left")
    # a pointer that rests on the row itself agrees with nothing
    both = F.coalesce((F.col("by_order.client") == F.col("by_name.client"))
                      & _strength("by_order").isNotNull() & _strength("by_name").isNotNull(), F.lit(False))
    pointed = pointed.select("export_file", "line_no", "client", *[
        F.struct(F.lit(by).alias("by"), F.col(f"by_{by}.client").alias("proposed"), _strength("by_order").alias("order"),
                 _strength("by_name").alias("name"), both.alias("both")).alias(f"from_{by}") for by in ("order", "name")])
    options = (pointed.select("export_file", "line_no", "client", F.explode(F.array("from_order", "from_name")).alias("option"))
               .select("export_file", "line_no", "client", "option.*")
               .where(F.when(F.col("by") == "order", F.col("order")).otherwise(F.col("name")).isNotNull()))
    # a few hundred kinds of evidence at most, whatever the number of rows
    kind = ["by", F.coalesce("order", F.lit("-")).alias("order"), F.coalesce("name", F.lit("-")).alias("name"), "both"]
    right = F.count_if(F.col("client") == F.col("proposed"))
    trust = (options.where("client IS NOT NULL").select("client", "proposed", *kind).groupBy("by", "order", "name", "both")
             .agg(((right + 1) / (F.count("*") + 2)).alias("likely")))
    best = (options.where("client IS NULL").select("export_file", "line_no", "proposed", *kind)
            .join(trust, ["by", "order", "name", "both"]).where(F.col("likely") >= LEAST_LIKELY)
            .groupBy("export_file", "line_no").agg(F.max(F.struct("likely", "proposed")).alias("best")))
    ids = staged.select("client_id").unionByName(clients.select("client_id")).where("client_id IS NOT NULL")
    spelt = (ids.groupBy("client_id").agg(F.count("*").alias("n")).groupBy(_client().alias("proposed"))
             .agg(F.max(F.struct("n", "client_id"))["client_id"].alias("proposed_client_id")))
    found = (best.select("export_file", "line_no", "best.proposed", F.col("best.likely").alias("confidence")).join(spelt, "proposed")
             .select("export_file", "line_no", "proposed_client_id", "confidence"))
    return (rows.where("client IS NULL").select("export_file", "line_no").distinct()
            .join(found, ["export_file", "line_no"], "left"))


def recovery_quality(proposals: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: of the rows whose client is known after all (``export_file, line_no, client_id``), how many got a proposal, and a right one."""
    judged = truth.select("export_file", "line_no", _client().alias("client")).join(proposals, ["export_file", "line_no"])
    made = F.count("proposed_client_id")
    right = F.count_if(_client("proposed_client_id") == F.col("client"))
    return judged.agg(F.count("*").alias("n_known"), (made / F.count("*")).alias("share_proposed"),
                      F.try_divide(right, made).alias("share_right"))
