"""Whole-table queries against reference SQL run by DuckDB over the same tables."""

from pathlib import Path

import pytest

from tests.compare import diff, duckdb_rows
from podium.plans import athletes, database, lake, messages, results
from podium.streaming import messages as streams, sessions, silence

PLANS_SQL = Path(lake.__file__).parent / "sql"
STREAM_SQL = Path(streams.__file__).parent / "sql"

CASES = [
    (lake.clean_text_keep_nulls_bio, PLANS_SQL / "clean_text_keep_nulls_bio.sql"),
    (lake.distinct_rows_bio_raw, PLANS_SQL / "distinct_rows_bio_raw.sql"),
    (lake.distinct_rows_results_raw, PLANS_SQL / "distinct_rows_results_raw.sql"),
    (lake.bronze_to_silver_bio, PLANS_SQL / "bronze_to_silver_bio.sql"),
    (lake.bronze_to_silver_results, PLANS_SQL / "bronze_to_silver_results.sql"),
    (lake.silver_bio_db, PLANS_SQL / "silver_bio_db.sql"),
    (lake.silver_documents_text, PLANS_SQL / "silver_documents_text.sql"),
    (lake.measure_parse_report, PLANS_SQL / "measure_parse_report.sql"),
    (lake.gold_avg_stats_null_keys_apart, PLANS_SQL / "gold_avg_stats_null_keys_apart.sql"),
    (lake.avg_by_country_sex, PLANS_SQL / "avg_by_country_sex.sql"),
    (lake.bio_conflicting_versions, PLANS_SQL / "bio_conflicting_versions.sql"),
    (results.athlete_medal_summary, PLANS_SQL / "athlete_medal_summary.sql"),
    (results.top_medal_athletes, PLANS_SQL / "top_medal_athletes.sql"),
    (results.country_medal_table, PLANS_SQL / "country_medal_table.sql"),
    (results.rank_athletes_within_sport, PLANS_SQL / "rank_athletes_within_sport.sql"),
    (results.country_switchers, PLANS_SQL / "country_switchers.sql"),
    (results.athlete_career_span, PLANS_SQL / "athlete_career_span.sql"),
    (results.non_finish_rates_by_sport, PLANS_SQL / "non_finish_rates_by_sport.sql"),
    (results.events_with_medal_anomalies, PLANS_SQL / "events_with_medal_anomalies.sql"),
    (results.medals_by_edition_country, PLANS_SQL / "medals_by_edition_country.sql"),
    (messages.parse_result_messages_table, PLANS_SQL / "parse_result_messages.sql"),
    (messages.consume_bio_messages, PLANS_SQL / "consume_bio_messages.sql"),
    (database.jdbc_partition_counts, PLANS_SQL / "jdbc_partition_counts.sql"),
    (database.validate_bio_db_measures, PLANS_SQL / "validate_bio_db_measures.sql"),
    (database.gold_avg_stats_db_bio, PLANS_SQL / "gold_avg_stats_db_bio.sql"),
    (results.age_at_games_by_sport, PLANS_SQL / "age_at_games_by_sport.sql"),
    (athletes.analysis_ready_results, PLANS_SQL / "analysis_ready_results.sql"),
    (athletes.recover_missing_athlete_ids, PLANS_SQL / "recover_missing_athlete_ids.sql"),
    (athletes.reconcile_bio_with_database, PLANS_SQL / "reconcile_bio_with_database.sql"),
    (streams.stream_enrich_messages, STREAM_SQL / "stream_enrich_messages.sql"),
    (silence.stream_silent_athletes, STREAM_SQL / "stream_silent_athletes.sql"),
    (sessions.stream_athlete_sessions, STREAM_SQL / "stream_athlete_sessions.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, query, sql, folder):
    from tests.conftest import DATA_DIR

    root = str(DATA_DIR / folder)
    cols, want = duckdb_rows(root, sql.read_text())
    got = [tuple(r[c] for c in cols) for r in query(spark, root).collect()]
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
