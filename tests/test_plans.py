"""Every ready-made plan with an exact result against the SQL that states it."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tallyhouse.operators.skew import DEFAULT_MAX_ROWS_PER_KEY, MAX_ROWS_PER_KEY_CONF
from tallyhouse.plans import (
    catalog,
    catalog_sql,
    checks,
    checks_sql,
    history,
    history_sql,
    lineage,
    lineage_sql,
    models,
    models_sql,
    projects,
    refresh,
    refresh_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_TOPIC = {
    "snapshots": {
        snapshots.month_and_total: snapshots_sql.MONTH_AND_TOTAL,
        snapshots.many_levels: snapshots_sql.MULTI_LEVEL_COUNTERS,
        snapshots.custom_counters: snapshots_sql.CUSTOM_COUNTERS,
        snapshots.filtered_quarters: snapshots_sql.FILTERED_QUARTERS,
        snapshots.member_cohorts: snapshots_sql.MEMBER_COHORTS,
        snapshots.many_tables: snapshots_sql.MULTI_TABLE_COUNTERS,
        snapshots.joined_view: snapshots_sql.JOINED_VIEW,
        snapshots.daily_backfill: snapshots_sql.DAILY_BACKFILL,
        snapshots.incremental_recount: snapshots_sql.INCREMENTAL_RECOUNT,
        snapshots.scheduled_history: snapshots_sql.SCHEDULED_HISTORY,
        snapshots.build_and_check: snapshots_sql.BUILD_AND_CHECK,
    },
    "history": {
        history.merged_runs: history_sql.MERGED_RUNS,
        history.source_row_versions: history_sql.SOURCE_ROW_VERSIONS,
        history.changed_events: history_sql.CHANGED_EVENTS,
        history.pruned: history_sql.PRUNED,
        history.latest_pairs: history_sql.LATEST_PAIRS,
        history.points_in_time: history_sql.POINTS_IN_TIME,
        history.damaged_cohorts: history_sql.DAMAGED_COHORTS,
        history.cohort_lifecycles: history_sql.COHORT_LIFECYCLES,
        history.compacted: history_sql.COMPACTED,
        history.reconciled_levels: history_sql.RECONCILED_LEVELS,
    },
    "checks": {
        checks.standard_violations: checks_sql.STANDARD_VIOLATIONS,
        checks.out_of_range: checks_sql.OUT_OF_RANGE,
        checks.changed_too_much: checks_sql.CHANGED_TOO_MUCH,
        checks.decreased: checks_sql.DECREASED,
        checks.zero_or_missing: checks_sql.ZERO_OR_MISSING,
        checks.rules_in_force: checks_sql.RULES_IN_FORCE,
        checks.faulty_settings: checks_sql.FAULTY_SETTINGS,
        checks.configured_violations: checks_sql.CONFIGURED_VIOLATIONS,
        checks.snapshot_verdicts: checks_sql.SNAPSHOT_VERDICTS,
        checks.nightly_failures: checks_sql.NIGHTLY_FAILURES,
        checks.limit_backtest: checks_sql.LIMIT_BACKTEST,
        checks.failing_month_clients: checks_sql.FAILING_MONTH_CLIENTS,
    },
    "refresh": {
        refresh.daily_refresh: refresh_sql.DAILY_REFRESH,
        refresh.hourly_refresh: refresh_sql.HOURLY_REFRESH,
        refresh.hourly_cascade: refresh_sql.HOURLY_CASCADE,
        refresh.decoded_messages: refresh_sql.DECODED_MESSAGES,
        refresh.routing_outcomes: refresh_sql.ROUTING_OUTCOMES,
        refresh.message_pulls: refresh_sql.MESSAGE_PULLS,
        refresh.last_runs: refresh_sql.LAST_RUNS,
        refresh.throttle_now: refresh_sql.THROTTLE_NOW,
        refresh.gate_by_tick: refresh_sql.GATE_BY_TICK,
        refresh.request_latency: refresh_sql.REQUEST_LATENCY,
        refresh.throttle_breaches: refresh_sql.THROTTLE_BREACHES,
        refresh.failing_tasks: refresh_sql.FAILING_TASKS,
        refresh.failure_notices: refresh_sql.FAILURE_NOTICES,
    },
    "lineage": {
        lineage.all_ancestors: lineage_sql.ALL_ANCESTORS,
        lineage.reporting_build: lineage_sql.REPORTING_BUILD,
        lineage.build_waves: lineage_sql.BUILD_WAVES,
        lineage.failure_impact: lineage_sql.FAILURE_IMPACT,
        lineage.stale_tables: lineage_sql.STALE_TABLES,
    },
    "models": {
        models.staged_source: models_sql.STAGED_SOURCE,
        models.owner_seed: models_sql.OWNER_SEED,
        models.rejected_owner_lines: models_sql.REJECTED_OWNER_LINES,
        models.built_warehouse: models_sql.BUILT_WAREHOUSE,
        models.clustered_model: models_sql.CLUSTERED_MODEL,
        models.date_function_call: models_sql.DATE_FUNCTION_CALL,
        models.owner_filter_call: models_sql.OWNER_FILTER_CALL,
        models.owner_calls: models_sql.OWNER_CALLS,
        models.date_calls: models_sql.DATE_CALLS,
        models.owner_coverage: models_sql.OWNER_COVERAGE,
        models.listed_owner_rows: models_sql.LISTED_OWNER_ROWS,
        models.cost_by_label: models_sql.COST_BY_LABEL,
    },
    "projects": {
        projects.gated_builds: (
            files("tallyhouse.plans") / "gated_builds.sql"
        ).read_text(),
        projects.versioned_events: (
            files("tallyhouse.plans") / "versioned_events.sql"
        ).read_text(),
    },
    "catalog": {
        catalog.orphan_commands: catalog_sql.ORPHAN_COMMANDS,
        catalog.cleanup_preview: catalog_sql.CLEANUP_PREVIEW,
        catalog.missing_relations: catalog_sql.MISSING_RELATIONS,
        catalog.rebuilt_tables: catalog_sql.REBUILT_TABLES,
        catalog.event_table_volumes: catalog_sql.EVENT_TABLE_VOLUMES,
        catalog.differing_events: catalog_sql.DIFFERING_EVENTS,
        catalog.drifting_months: catalog_sql.DRIFTING_MONTHS,
    },
    "streams": {
        streams.hourly_requests: streams_sql.HOURLY_REQUESTS,
        streams.throttled_requests: streams_sql.THROTTLED_REQUESTS,
        streams.published_events: streams_sql.PUBLISHED_EVENTS,
        streams.overdue_requests: streams_sql.OVERDUE_REQUESTS,
        streams.running_counters: streams_sql.RUNNING_COUNTERS,
        streams.streamed_history: streams_sql.STREAMED_HISTORY,
        streams.drift_alerts: streams_sql.DRIFT_ALERTS,
    },
}


def compare_with_sql(
    spark, subtests, topic, data_dir, max_rows_per_key=DEFAULT_MAX_ROWS_PER_KEY
):
    """One subtest per plan. To save time they run side by side, unless they share catalog names."""

    def compare(plan, sql):
        session = spark.newSession()
        session.conf.set(MAX_ROWS_PER_KEY_CONF, max_rows_per_key)
        result = plan(session, data_dir)
        assert_matches_sql(
            result.drop("row_id") if topic == "snapshots" else result, sql, data_dir
        )

    with ThreadPoolExecutor(1 if topic == "models" else 6) as pool:
        outcomes = {
            plan.__name__: pool.submit(compare, plan, sql)
            for plan, sql in REFERENCE_SQL_BY_TOPIC[topic].items()
        }
    for name, outcome in outcomes.items():
        with subtests.test(name):
            outcome.result()


@pytest.mark.parametrize("topic", REFERENCE_SQL_BY_TOPIC)
@pytest.mark.parametrize("export", ["sample_dir", "awkward_dir", "empty_dir"])
def test_plans_match_their_sql(spark, subtests, request, topic, export):
    compare_with_sql(spark, subtests, topic, request.getfixturevalue(export))


@pytest.mark.parametrize("topic", ["history", "checks", "refresh", "catalog"])
def test_results_stay_the_same_when_keys_count_as_hot(
    spark, subtests, topic, awkward_dir
):
    compare_with_sql(spark, subtests, topic, awkward_dir, max_rows_per_key=5)
