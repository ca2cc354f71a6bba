"""Names and columns of the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.sources.tables import read_table

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
BIO_DB = "athlete_bio_db"
MESSAGES = "result_messages"
LANDING_LINES = "landing_lines"
GOLD_TABLE = "avg_stats"

# Columns the landed CSV headers name, in order, per bronze table.
BIO_COLUMNS = (
    "athlete_id", "name", "sex", "born", "height", "weight",
    "country", "country_noc", "description", "special_notes",
)
RESULT_COLUMNS = (
    "edition", "edition_id", "country_noc", "sport", "event", "result_id",
    "athlete", "athlete_id", "pos", "medal", "is_team_sport",
)
EXPECTED_COLUMNS = {BIO: BIO_COLUMNS, RESULTS: RESULT_COLUMNS}

# Typed columns of the database athlete table.
BIO_DB_SCHEMA = (
    "athlete_id bigint, name string, sex string, born date, height double, weight double, "
    "country string, country_noc string, description string, special_notes string"
)


def bronze_bio(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BIO)


def bronze_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESULTS)


def bio_db(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BIO_DB)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES)


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_LINES)
