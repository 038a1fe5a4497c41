"""Names that one typing error turns into each other.

Each kind of error is an equi-join of its own.  Two names that differ in one
character are equal once that character is blanked out; a name with a character
too many equals the other once it is deleted; and swapped neighbours are swapped
back.  So no name is compared with all others, and nearly every match is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.identity import IGNORED_NAMES, normalize_name
from orderstar.sources.tables import materialize


def _places(name: str, last: int = 0):
    """The places 1, 2, ... of a name, leaving out the ``last`` ones."""
    n = F.char_length(name) - last
    return F.explode(F.when(n > 0, F.sequence(F.lit(1), n)))


def _without(name: str, drop: int = 1) -> str:
    return f"concat(left({name}, i - 1), substr({name}, i + {drop}))"


def name_typos(names: DataFrame) -> DataFrame:
    """Pairs ``name_a, name_b`` of different names (``name``, distinct) one typing error apart, the smaller first.

    An error is one character inserted, deleted or replaced, or two
    neighbours swapped.  Characters are code points.  The joins compare
    hashes and then the names themselves.
    """
    blanked = names.select("name", _places("name").alias("i")).withColumn("key", F.xxhash64("i", F.expr(_without("name"))))
    a, b = (blanked.select(F.col("name").alias(f"name_{s}"), F.col("i").alias(f"i_{s}"), "key") for s in "ab")
    replaced = (a.join(b, "key").where("name_a < name_b AND i_a = i_b").withColumn("i", F.col("i_a"))
                .where(f"{_without('name_a')} = {_without('name_b')}"))

    whole = names.select(F.col("name").alias("other"), F.xxhash64("name").alias("key"))

    def equal_to(edit: str, last: int) -> DataFrame:
        """Names that ``edit`` at some place turns into another name."""
        edited = names.select("name", _places("name", last).alias("i")).withColumn("key", F.xxhash64(F.expr(edit)))
        return edited.join(whole, "key").where(f"{edit} = other AND name <> other").select(
            F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"))

    swapped = "concat(left(name, i - 1), substr(name, i + 1, 1), substr(name, i, 1), substr(name, i + 2))"
    return (replaced.select("name_a", "name_b").union(equal_to(_without("name"), 0)).union(equal_to(swapped, 1))).distinct()


def misspelt_client_names(staged: DataFrame) -> DataFrame:
    """Client names one typing error apart, after normalization, with the staged rows that carry each."""
    spellings = staged.where("client_name IS NOT NULL").groupBy("client_name").agg(F.count("*").alias("n"))
    names = materialize(spellings.select(normalize_name("client_name").alias("name"), "n").where(~F.col("name").isin(IGNORED_NAMES))
                        .groupBy("name").agg(F.sum("n").alias("n_rows")), "client-names")
    rows = [names.select(F.col("name").alias(f"name_{s}"), F.col("n_rows").alias(f"n_rows_{s}")) for s in "ab"]
    return (name_typos(names.select("name")).join(rows[0], "name_a").join(rows[1], "name_b")
            .select("name_a", "name_b", "n_rows_a", "n_rows_b"))
