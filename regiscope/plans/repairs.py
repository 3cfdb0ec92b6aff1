"""Repairs of faulty deliveries: region codes with several new codes, and files that came twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.operators import layouts as layout_ops
from regiscope.operators import lookups as lookup_ops
from regiscope.operators import register as register_ops
from regiscope.operators.lookups import CheckedLookup
from regiscope.plans.register import checked_lookups, clean_register
from regiscope.session import work_dir
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

#: From this year on, files carry the current region codes.
FIRST_YEAR_OF_NEW_REGIONS = "2015"


def settle_crosswalk(records: DataFrame, crosswalk: DataFrame, margin: float = 0.5) -> DataFrame:
    """One row per old region code: its number of candidates, the new code and the share of votes for it.

    An old code with several new ones is settled by the normalised ``records``
    that carry it: each votes for the region where its department lies in the
    latest year. The winner needs more than ``margin`` of the votes, else
    ``new_code`` is null. Records are first counted by region, department and
    year, so everything else works on a few thousand rows.
    """
    counted = records.dropna(subset=["DEP", "REGION"]).groupBy("REGION", "DEP", "ANNEE").agg(F.count(F.lit(1)).alias("n"))
    cells = sinks.materialise(counted.withColumn("latest", F.max("ANNEE").over(Window.partitionBy())))
    current = cells.where("ANNEE = latest").groupBy("DEP").agg(F.min(F.struct(-F.col("n"), "REGION"))["REGION"].alias("new_code"))
    votes = cells.where(F.col("ANNEE") < FIRST_YEAR_OF_NEW_REGIONS).join(current, "DEP").groupBy(F.col("REGION").alias("ancien_code"), "new_code")
    counts = votes.agg(F.sum("n").alias("votes")).withColumn("all_votes", F.sum("votes").over(Window.partitionBy("ancien_code")))
    totals = counts.select("ancien_code", "all_votes").distinct()
    candidates = lookup_ops.crosswalk_codes(crosswalk).distinct()
    judged = candidates.join(counts.drop("all_votes"), ["ancien_code", "new_code"], "left").join(totals, "ancien_code", "left")
    best = judged.groupBy("ancien_code").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.max(F.struct(F.coalesce("votes", F.lit(0)).alias("votes"), "new_code")).alias("best"),
        F.max("all_votes").alias("all_votes"),
    )
    several = F.col("n_candidates") > 1
    shared = best.withColumn("share", F.when(several, F.col("best.votes") / F.col("all_votes")))
    return shared.select(
        "ancien_code", "n_candidates", F.when(~several | (F.col("share") > margin), F.col("best.new_code")).alias("new_code"), "share"
    )


def resolve_ambiguous_regions(sources: RegisterSources, out_dir: str | None = None) -> DataFrame:
    """Settle the crosswalk of ``sources`` and build the register with it; codes that stay undecided are kept as filed.

    Writes ``crosswalk/`` (also returned), ``undecided/`` with the codes to look
    into, and ``register/`` below ``out_dir``.
    """
    spark = sources.crosswalk.sparkSession
    out = out_dir or work_dir(spark, "regions")
    records = register_ops.normalise_codes(layout_ops.harmonise_layouts(sources.layouts))
    settle_crosswalk(records, sources.crosswalk).write.parquet(f"{out}/crosswalk")
    settled = spark.read.parquet(f"{out}/crosswalk")
    settled.where("new_code IS NULL").write.parquet(f"{out}/undecided")
    codes = CheckedLookup("crosswalk_codes", settled.dropna(subset=["new_code"]).select("ancien_code", "new_code"), "ancien_code")
    clean_register(sources, {**checked_lookups(sources, ["region_names"]), "crosswalk_codes": codes}).write.parquet(f"{out}/register")
    return settled


def _halves(number: Column) -> list[Column]:
    """A 64-bit number as two smaller ones, whose sums over a file can't overflow."""
    return [F.shiftright(number, 32), number.bitwiseAND(F.lit(0xFFFFFFFF))]


def file_fingerprints(layout: DataFrame) -> DataFrame:
    """One row per ``source_file`` of a layout table: ``n_records`` and a fingerprint of its records in any order.

    The fingerprint adds up two 64-bit hashes of every record, so repeated
    records count as often as they occur, and files are reduced within each task.
    """
    columns = sorted(c for c in layout.columns if c != "source_file")
    # Hashes pass over nulls, so it is hashed too whether a value is null.
    values = [part for c in columns for part in (F.isnull(c), F.col(c))]
    sums = [F.sum(half) for seed in (1, 2) for half in _halves(F.xxhash64(F.lit(seed), *values))]
    rows = layout.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_records"), F.array(*sums).alias("sums"))
    return rows.withColumn("layout", F.lit(",".join(columns)))


def find_copies(layouts: tuple[DataFrame, ...]) -> DataFrame:
    """One row per file: its number of records, and the first file by name with the same ones (null if that is itself)."""
    files = reduce(DataFrame.unionByName, map(file_fingerprints, layouts))
    first = F.min("source_file").over(Window.partitionBy("layout", "n_records", "sums"))
    return files.select("source_file", "n_records", F.nullif(first, "source_file").alias("copy_of"))


def repeated_register_files(layouts: tuple[DataFrame, ...], out_dir: str | None = None) -> DataFrame:
    """Find files that were delivered again under another name and stack the records of all others.

    Writes ``files/`` (also returned) and ``register/``, with normalised codes, below ``out_dir``.
    """
    spark = layouts[0].sparkSession
    out = out_dir or work_dir(spark, "copies")
    find_copies(layouts).write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    copies = files.where("copy_of IS NOT NULL").select("source_file")
    once = layout_ops.harmonise_layouts([df.join(copies, "source_file", "left_anti") for df in layouts], keep_source_file=True)
    register_ops.normalise_codes(once).write.parquet(f"{out}/register")
    return files
