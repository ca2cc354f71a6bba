"""Growing a standing lake: newly landed files join the bronze tables, silver and gold follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import silver
from podium.operators.gold import GOLD_KEYS, average_by, reduce_pairs
from podium.plans.landing import require_matching_headers
from podium.plans.tables import BIO, GOLD_TABLE, RESULTS
from podium.sources.landing import folder_header, landed_names, parse_lines, read_landing_files
from podium.sources.tables import add_to_zone, read_additions, read_zone, side_by_side, write_zone
from podium.zones import Zones

#: Column of added bronze rows that names their landed file. Readers of the zone do not see it.
FILE = "_landed_file"


def add_landed_files(spark: SparkSession, landing: str, table: str, zones: Zones) -> int:
    """Add the rows of all files in ``landing/<table>/`` that bronze does not hold yet; gives their number of files.

    The rows carry their file's name, so what is in bronze and what has been
    added cannot differ: both appear when the write is complete. A file is
    known by its name.
    """
    files = landed_names(spark, f"{landing}/{table}")
    known = read_additions(spark, zones.bronze(table))
    if known is not None:
        files = files.join(known.select(F.col(FILE).alias("file_name")).distinct(), "file_name", "left_anti")
    # The driver lists a folder's files in any case; their rows stay on the executors.
    new = [r.path for r in files.select("path").collect()]
    if new:
        lines = read_landing_files(spark, new)
        require_matching_headers(lines)
        rows = parse_lines(lines, folder_header(lines), keep=("file_name",)).withColumnRenamed("file_name", FILE)
        add_to_zone(rows, zones.bronze(table))
    return len(new)


def _pairs(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Pairs of a result and a bio row in each gold group."""
    reduced = reduce_pairs(results, bio, {"sport": "sport", "medal": "medal"}, {"sex": "sex", "country_noc": "country_noc"}, measures=())
    return reduced.groupBy(*GOLD_KEYS).agg(F.sum("pairs").alias("pairs"))


def _with_pairs(gold: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Gold rows with the pairs of their group as column ``name``; 0 if it has none."""
    pairs = pairs.select(*(F.col(k).alias(f"_{k}") for k in GOLD_KEYS), F.col("pairs").alias("_pairs"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GOLD_KEYS]
    return gold.join(pairs, same, "left").select(*gold.columns, F.coalesce("_pairs", F.lit(0)).alias(name))


def grow_lake(spark: SparkSession, landing: str, lake: str) -> DataFrame:
    """Add the CSV files in ``landing/<table>/`` to the lake in the folder ``lake`` and make silver and gold anew.

    The lake has bronze, silver and gold tables already. Each file is added
    once, however often this runs; a run without new files changes the gold
    time stamp only. Silver and gold get new versions, so readers keep the old
    tables until a new one is complete, and if a run fails. One run at a time.

    Gives the new gold table with ``pairs_before`` and ``pairs_after``: pairs
    of a result and a bio row in each group, of the silver tables that the run
    found and of those that it wrote. The stored table has the latter as ``pairs``.
    """
    zones = Zones(lake)
    before = _pairs(*(read_zone(spark, zones.silver(t)) for t in (RESULTS, BIO)))
    for table in (RESULTS, BIO):
        add_landed_files(spark, landing, table, zones)
    side_by_side(spark, lambda t: write_zone(silver(read_zone(spark, zones.bronze(t))), zones.silver(t)), (RESULTS, BIO))
    results, bio = (read_zone(spark, zones.silver(t)) for t in (RESULTS, BIO))
    # In one job with the averages, the pairs share their shuffled results.
    write_zone(_with_pairs(average_by(results, bio), _pairs(results, bio), "pairs"), zones.gold(GOLD_TABLE))
    out = _with_pairs(read_zone(spark, zones.gold(GOLD_TABLE)), before, "pairs_before")
    return out.select(*(c for c in out.columns if c != "pairs"), F.col("pairs").alias("pairs_after"))
