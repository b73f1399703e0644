"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every id in ``links``.

    ``links`` has two columns of ids; direction, repeats and links of an id to
    itself don't matter, and rows with a null are left out.  Each round hangs an
    id's larger neighbours on its smallest one, then its smaller neighbours
    likewise, until nothing changes.  Distances at least halve, so a chain of n
    links takes about log n rounds.  Every round's links are stored in the
    shared checkpoint folder.  Minima are taken within tasks before rows are
    shuffled, and joins leave the splitting of ids with very many links to
    adaptive execution.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    given = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    ids = given.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    stars = given.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return ids.join(stars.select(F.col("a").alias("id"), F.col("b").alias("component")), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest of the id and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them; ``a`` is the larger end of every link."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()
