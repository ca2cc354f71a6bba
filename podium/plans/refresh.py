"""Gold averages that follow changes of silver: only the groups of changed athletes are worked on.

Beside the gold table lies a table of totals: per group the sums and counts
behind its averages, and the names of the silver folders that they describe.
A refresh compares these folders with today's, takes the old pairs of all
athletes with changed rows off the totals and adds their new ones. Sums are
whole numbers, so nothing drifts however many refreshes follow.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.parsing import as_double
from podium.functions.text import silver
from podium.operators.gold import GOLD_KEYS, MEASURES, reduce_pairs
from podium.plans.landing import bronze_rows, landed_bio, upsert
from podium.plans.tables import BIO, GOLD_TABLE, RESULTS, bronze_bio, bronze_results, landing_lines
from podium.session import run_dir
from podium.sources.tables import add_to_zone, is_complete, read_zone, write_zone, zone_folders
from podium.zones import Zones

TOTALS_TABLE = "avg_stats_totals"
#: Measures are added up as whole billionths.
UNIT = 1e9
#: Numbers that are no whole billionths under a milliard, NaN and infinity included, stay apart as keys of the totals.
FAR = tuple(f"far_{m}" for m in MEASURES)
SUMS = ("pairs", *(f"{m}_{part}" for m in MEASURES for part in ("sum", "read")))


def pair_totals(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per gold group and far values: pairs and, per measure, the sum in billionths and the number of values in it."""
    for m in MEASURES:
        value = as_double(m)
        near = (F.abs(value) < UNIT) & (F.rint(value * UNIT) / UNIT == value)
        whole = F.when(near, F.rint(value * UNIT)).try_cast("decimal(38,0)")
        bio = bio.withColumns({f"far_{m}": F.when(~near, value), m: whole})
    bio_keys = {k: k for k in ("sex", "country_noc", *FAR)}
    reduced = reduce_pairs(results, bio, {"sport": "sport", "medal": "medal"}, bio_keys, reader=lambda c: c)
    return reduced.groupBy(*GOLD_KEYS, *FAR).agg(*(F.sum(c).alias(c) for c in SUMS))


def gold_of(totals: DataFrame) -> DataFrame:
    """The gold table that the totals stand for, with the pairs of each group."""

    def mean(m: str) -> Column:
        far = F.col(f"far_{m}")
        total = F.coalesce(F.sum(f"{m}_sum").cast("double") / UNIT, F.lit(0.0)) + F.coalesce(F.sum(far * F.col("pairs")), F.lit(0.0))
        return F.try_divide(total, F.sum(F.col(f"{m}_read") + F.when(far.isNotNull(), F.col("pairs")).otherwise(0))).alias(f"avg_{m}")

    return totals.groupBy(*GOLD_KEYS).agg(*map(mean, MEASURES), F.sum("pairs").alias("pairs"), F.max("timestamp").alias("timestamp"))


def adjust(totals: DataFrame | None, gone: DataFrame | None, come: DataFrame, at: Column) -> DataFrame:
    """Totals with those of ``gone`` taken off and those of ``come`` added; the groups in either get the time ``at``."""
    rows = come.withColumn("timestamp", at)
    if gone is not None:
        rows = rows.unionByName(gone.select(*GOLD_KEYS, *FAR, *((-F.col(c)).alias(c) for c in SUMS), at.alias("timestamp")))
    if totals is not None:
        rows = rows.unionByName(totals.select(rows.columns))
    summed = rows.groupBy(*GOLD_KEYS, *FAR).agg(*(F.sum(c).cast(come.schema[c].dataType).alias(c) for c in SUMS), F.max("timestamp").alias("timestamp"))
    # A group has one row, and one more for each different far value.
    newest = F.max("timestamp").over(Window.partitionBy(*GOLD_KEYS))
    return summed.withColumn("timestamp", newest).where("pairs != 0")


def changed_ids(spark: SparkSession, old: list[str], new: list[str]) -> DataFrame:
    """Athlete ids of the rows that only one of two sets of folders holds, once or more. Folders in both are not read."""
    gone, come = ([p for p in a if p not in b] for a, b in ((old, new), (new, old)))
    sides = [spark.read.parquet(*paths).withColumn("_n", F.lit(n)) for paths, n in ((gone, -1), (come, 1)) if paths]
    if not sides:
        return spark.createDataFrame([], "athlete_id string")
    if len(sides) == 1:
        return sides[0].select("athlete_id")
    rows = sides[0].unionByName(sides[1])
    # Both versions are compared whole, so their rows, which may hold long texts, stand as digests.
    content = F.to_json(F.struct(*(F.col(f"`{c}`") for c in rows.columns if c != "_n")), {"ignoreNullFields": "false"})
    digests = rows.select("athlete_id", F.unhex(F.sha2(content, 256)).alias("_row"), "_n")
    return digests.groupBy("athlete_id", "_row").agg(F.sum("_n").alias("_n")).where("_n != 0").select("athlete_id")


def refresh_gold(spark: SparkSession, lake: str) -> DataFrame:
    """Bring the gold table of the lake in the folder ``lake`` up to date with its silver tables.

    Gives the gold table with ``pairs``, ``timestamp`` (the start of the last
    refresh that touched the group) and ``touched``: whether this was the one.
    A group is touched if an athlete with an added or removed silver row has a
    pair in it, before or after; groups without pairs go.

    The totals and the names of the silver folders behind them appear
    together, so a change counts once: a run that stops before adds nothing,
    and one that stops after leaves the next to write the gold table. The old
    gold table is readable until then. Keep the silver versions that the last
    refresh read; without them, the totals are built anew from all rows, as in
    the first run. One run at a time.
    """
    zones = Zones(lake)
    start = time.time_ns() // 1000
    gold, kept = zones.gold(GOLD_TABLE), zones.gold(TOTALS_TABLE)
    totals = read_zone(spark, kept) if zone_folders(spark, kept) else None
    first = totals.select("sources").first() if totals is not None else None
    old = [zones.silver(s) for s in first.sources] if first else []
    if not all(is_complete(spark, s) for s in old):
        old = []
    new = [p for t in (RESULTS, BIO) for p in zone_folders(spark, zones.silver(t))]

    def of(folders: list[str], table: str) -> list[str]:
        return [p for p in folders if p.startswith(f"{zones.silver(table)}/")]

    def pairs(folders: list[str], ids: DataFrame | None) -> DataFrame:
        sides = [spark.read.parquet(*of(folders, t)) for t in (RESULTS, BIO)]
        return pair_totals(*(s if ids is None else s.join(ids, "athlete_id", "left_semi") for s in sides))

    if sorted(old) != sorted(new):
        at, sources = F.timestamp_micros(F.lit(start)), F.array(*(F.lit(p[len(zones.silver("")):]) for p in new))
        if old:
            # Four joins use the ids. As a written table their size is known, so that few ids are broadcast and many are not.
            path = run_dir(spark, "changed-ids")
            found = (changed_ids(spark, of(old, t), of(new, t)) for t in (RESULTS, BIO))
            next(found).union(next(found)).distinct().write.parquet(path)
            ids = spark.read.parquet(path)
            fresh = adjust(totals, pairs(old, ids), pairs(new, ids), at)
        else:
            fresh = adjust(None, None, pairs(new, None), at)
        write_zone(fresh.withColumn("sources", sources), kept)
        totals = read_zone(spark, kept)

    before = None
    if zone_folders(spark, gold):
        before = read_zone(spark, gold).agg(F.unix_micros(F.max("timestamp"))).first()[0]
    touched = F.unix_micros("timestamp") > F.lit(before) if before is not None else F.lit(True)
    write_zone(gold_of(totals).withColumn("touched", touched), gold)
    columns = (*GOLD_KEYS, *(f"avg_{m}" for m in MEASURES), "pairs", "touched", "timestamp")
    return read_zone(spark, gold).select(*columns)


def land_in_silver(lines: DataFrame, zones: Zones) -> None:
    """Merge landed lines into the silver tables: new result rows are added, re-sent athletes replaced. Again changes nothing.

    Landed rows are written to a table of their own first. Its size is known,
    so a landing that is small beside the lake is broadcast to the silver
    rows, which then need not move to be compared with it.
    """
    spark = lines.sparkSession

    def written(rows: DataFrame) -> DataFrame:
        path = run_dir(spark, "landed-rows")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    landed = written(silver(bronze_rows(lines, RESULTS)))
    old = read_zone(spark, zones.silver(RESULTS)).select(landed.columns)
    # Only rows with the hash of a landed row can equal one.
    hashes = landed.select(F.xxhash64(*landed.columns).alias("_hash"))
    alike = old.join(hashes, F.xxhash64(*old.columns) == F.col("_hash"), "left_semi")
    add_to_zone(landed.subtract(alike), zones.silver(RESULTS))
    write_zone(upsert(read_zone(spark, zones.silver(BIO)), written(landed_bio(lines))), zones.silver(BIO))


def refresh_gold_with_changes(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Gold averages of the bronze tables, brought up to date after the landed files join silver."""
    zones = Zones(lake or run_dir(spark, "refreshed-lake"))
    for table, bronze in ((RESULTS, bronze_results), (BIO, bronze_bio)):
        write_zone(silver(bronze(spark, root)), zones.silver(table))
    refresh_gold(spark, zones.root)
    land_in_silver(landing_lines(spark, root), zones)
    return refresh_gold(spark, zones.root)
