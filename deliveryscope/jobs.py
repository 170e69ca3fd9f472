"""Jobs over stored tables: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds
``subtask_snapshot.parquet``, ``delivery_plan.parquet``,
``tracker_issues.parquet`` and the other tables, reads them with declared
schemas and runs one operator over all phases and lake views at once.
Parameters keep the dashboard's defaults and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .config import DEFAULT_RULES, DeliveryRules
from .operators import audits, forecast, history, issues, links, odds, points, stories, subtasks
from .session import checkpoint_root, prepare, scratch_path
from .streaming.issue_state import IssueStateStream, export_pages
from .streaming.subtask_snapshot import SubtaskSnapshotStream
from .plans import backtest, choices, extraction, extraction_history, progress_history, reports
from .plans.state_table import IssueStateTable
from .plans.version_table import IssueVersionTable
from .sources import snapshot_csv
from .sources.tables import read_table


def _story_inputs(spark: SparkSession, base_dir: str, rules: DeliveryRules) -> stories.StoryInputs:
    prepare(spark)
    return stories.StoryInputs(
        read_table(spark, base_dir, "subtask_snapshot"), read_table(spark, base_dir, "delivery_plan"), rules
    )


def story_burnup_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Cumulative planned, delivered and partially delivered stories per view and day."""
    return stories.story_burnup(_story_inputs(spark, base_dir, rules))


def daily_story_series_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stories planned, delivered whole and delivered in part, per view and day."""
    return stories.daily_story_series(_story_inputs(spark, base_dir, rules))


def planned_per_day_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned story finishes per view and due day."""
    return stories.planned_per_day(_story_inputs(spark, base_dir, rules))


def planned_subtasks_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtasks of planned stories with their partial-credit weights."""
    return stories.planned_subtasks(_story_inputs(spark, base_dir, rules))


def delivered_stories_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned stories delivered whole, with their delivery time."""
    return stories.delivered_stories(_story_inputs(spark, base_dir, rules))


def actual_to_date_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The credited part of each story burn-up, numbered by row."""
    return stories.actual_to_date(_story_inputs(spark, base_dir, rules))


def story_kpis_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story headline per view: dated plan rows, delivered stories, percent, deadline."""
    return stories.story_kpis(_story_inputs(spark, base_dir, rules))


# ---------------------------------------------------------------- story points and forecasts

def subtask_points_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Every subtask with the points of its story title."""
    return points.subtask_points(_story_inputs(spark, base_dir, rules))


def total_points_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Points in scope per view, each distinct story title counted once."""
    return points.total_points(_story_inputs(spark, base_dir, rules))


def planned_points_per_day_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned points per view and due day, from the plan's titles."""
    return points.planned_points_per_day(_story_inputs(spark, base_dir, rules))


def planned_points_burnup_job(spark: SparkSession, base_dir: str, anchor: dt.date | None = None,
                              rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Running planned points per view, anchored with a zero row at the start date."""
    return points.planned_points_burnup(_story_inputs(spark, base_dir, rules), anchor)


def delivered_story_points_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story titles delivered whole, with delivery time and points."""
    return points.delivered_story_points(_story_inputs(spark, base_dir, rules))


def points_per_day_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Points delivered per view and UTC day."""
    return points.points_per_day(_story_inputs(spark, base_dir, rules))


def points_burnup_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Running delivered points over delivery days, numbered by row."""
    return points.points_burnup(_story_inputs(spark, base_dir, rules))


def points_kpis_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Total and delivered points, percent and deadline per view."""
    return points.points_kpis(_story_inputs(spark, base_dir, rules))


def points_pace_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Fitted point pace per view, floored."""
    return forecast.points_pace(_story_inputs(spark, base_dir, rules))


def points_projection_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Projected point burn-up per scenario, capped at the deadline."""
    return forecast.points_projection(_story_inputs(spark, base_dir, rules))


def points_forecast_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Best and worst point completion dates per view."""
    return forecast.points_forecast(_story_inputs(spark, base_dir, rules))


def expected_points_curve_job(spark: SparkSession, base_dir: str, anchor: dt.date | None = None,
                              rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Expected cumulative points from the anchor date to the deadline."""
    return forecast.expected_points_curve(_story_inputs(spark, base_dir, rules), anchor)


def story_pace_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Fitted story pace per view."""
    return forecast.story_pace(_story_inputs(spark, base_dir, rules))


def story_projection_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Projected story burn-up per scenario."""
    return forecast.story_projection(_story_inputs(spark, base_dir, rules))


def story_forecast_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Best, current and worst story completion dates and the slip per view."""
    return forecast.story_forecast(_story_inputs(spark, base_dir, rules))


def expected_curve_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Expected cumulative stories from the first burn-up day to the deadline."""
    return forecast.expected_curve(_story_inputs(spark, base_dir, rules))


# ---------------------------------------------------------------- snapshot KPIs, filters and listings

def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "subtask_snapshot")


def _plan(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "delivery_plan")


def flag_subtask_status_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Each status spelling with its delivered, closed and in-progress flags."""
    return subtasks.flag_subtask_status(_snapshot(spark, base_dir), rules)


def subtask_kpis_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtask counts and shares per view."""
    return subtasks.subtask_kpis(_snapshot(spark, base_dir), rules)


def status_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtasks per raw status per view."""
    return subtasks.distribution(_snapshot(spark, base_dir), "status")


def category_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtasks per written category per view."""
    return subtasks.distribution(_snapshot(spark, base_dir), "category")


def lake_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtasks per lake value per view."""
    return subtasks.distribution(_snapshot(spark, base_dir), "lake", "value")


def category_counters_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story bugs and business-rule subtasks per view."""
    return subtasks.category_counters(_snapshot(spark, base_dir), rules)


def progress_headline_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                          rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned versus actual completion per phase."""
    return subtasks.progress_headline(_snapshot(spark, base_dir), _plan(spark, base_dir), as_of, rules)


def cascade_filter_job(spark: SparkSession, base_dir: str, phase: str = "ONDA_3", lake: str | None = "VENDAS",
                       story_title: str | None = None, category: str | None = None) -> DataFrame:
    """Subtasks matching the cascading lake, story and category choices."""
    return subtasks.cascade_filter(_snapshot(spark, base_dir), phase, lake, story_title, category)


def filter_figures_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                       rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtask and story-point figures for every choice of lake, story and category; the distributions are written."""
    return choices.run_filter_report(_snapshot(spark, base_dir), _plan(spark, base_dir), scratch_path(spark, "filter-report"), as_of, rules)


def filter_options_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices the cascading selectors offer per phase."""
    return subtasks.filter_options(_snapshot(spark, base_dir))


def critical_subtask_age_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                             rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Age in whole days of every open critical subtask."""
    return subtasks.critical_subtask_age(_snapshot(spark, base_dir), as_of, rules)


def stale_critical_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                       rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stale open critical subtasks, oldest first, numbered per phase."""
    return subtasks.stale_critical(_snapshot(spark, base_dir), as_of, rules)


def stale_critical_counts_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                              rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stale open critical subtasks per phase and category."""
    return subtasks.stale_critical_counts(_snapshot(spark, base_dir), as_of, rules)


def approx_age_quantiles_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                             rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th percentile age of open subtasks."""
    return subtasks.approx_age_quantiles(_snapshot(spark, base_dir), as_of, rules)


def detail_listing_job(spark: SparkSession, base_dir: str, order_by: str = "issue_key") -> DataFrame:
    """Every subtask of a phase, numbered in the stated order."""
    return subtasks.detail_listing(_snapshot(spark, base_dir), order_by)


# ---------------------------------------------------------------- rule tables and audits

def tag_lake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lake derived from each distinct story title."""
    return audits.tag_lake_table(_snapshot(spark, base_dir))


def classify_subtasks_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Category of each distinct subtask title."""
    return audits.classify_subtasks(_snapshot(spark, base_dir), rules)


def story_id_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag and story id of each distinct story title."""
    return audits.story_id_keys(_snapshot(spark, base_dir))


def size_points_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Size letter and points of each distinct story title."""
    return audits.size_points_table(_snapshot(spark, base_dir), rules)


def parse_created_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall-clock time of each distinct creation text."""
    return audits.parse_created_table(_snapshot(spark, base_dir))


def parse_updated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instant and UTC day of each distinct update text."""
    return audits.parse_updated_table(_snapshot(spark, base_dir))


def clean_delivery_plan_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Typed plan lines: story id, due date and points."""
    return audits.clean_delivery_plan(_plan(spark, base_dir), rules)


def lake_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Written lakes that differ from the story tag's lake, per phase."""
    return audits.lake_mismatch(_snapshot(spark, base_dir))


def category_mismatch_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Written categories that differ from the title rules, per phase."""
    return audits.category_mismatch(_snapshot(spark, base_dir), rules)


def plan_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned and started stories matched per phase."""
    return audits.plan_coverage(_snapshot(spark, base_dir), _plan(spark, base_dir))


def plan_duplicate_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stories planned more than once per phase."""
    return audits.plan_duplicate_ids(_plan(spark, base_dir))


# ---------------------------------------------------------------- tracker exports

def _issues(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "tracker_issues")


def flatten_issue_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported issue document as one typed flat row."""
    return issues.flatten_issue_records(_issues(spark, base_dir))


def merge_issue_exports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state per issue key, after merging all export runs into a new state table."""
    exports = _issues(spark, base_dir)
    table = IssueStateTable(spark, scratch_path(spark, "issue-state"))
    table.apply(exports)
    return table.current()


def issue_hierarchy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree level of every current issue."""
    return issues.issue_hierarchy(issues.current_issues(_issues(spark, base_dir)))


def hierarchy_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues per tree level for every project."""
    tree = issues.issue_hierarchy(issues.current_issues(_issues(spark, base_dir)))
    return issues.hierarchy_counts(tree, read_table(spark, base_dir, "tracker_projects"))


def status_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed status changes per issue."""
    return issues.status_transitions(_issues(spark, base_dir))


def cycle_time_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Creation to first observed delivery per delivered issue."""
    return issues.cycle_time(_issues(spark, base_dir), rules)


def late_row_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per export run that landed after a newer copy."""
    return issues.late_row_audit(_issues(spark, base_dir))


def export_run_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation of every extraction run."""
    return issues.export_run_audit(read_table(spark, base_dir, "export_runs"), _issues(spark, base_dir))


def approx_daily_active_issues_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct issues fetched per project and day."""
    return issues.approx_daily_active_issues(_issues(spark, base_dir))


def snapshot_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot subtasks compared with the tracker's current state."""
    return issues.snapshot_drift(_snapshot(spark, base_dir), issues.current_issues(_issues(spark, base_dir)))


# ---------------------------------------------------------------- snapshot files

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "snapshot_lines")


def read_subtask_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot file lines read as quoted CSV into the 11 typed columns."""
    return snapshot_csv.read_subtask_csv(_lines(spark, base_dir))


def repair_ragged_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot file lines recovered by the five-fields-at-each-end rule."""
    return snapshot_csv.repair_ragged_csv(_lines(spark, base_dir))


def load_subtask_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot files loaded: quoted records plus repaired ragged lines."""
    return snapshot_csv.load_subtask_files(_lines(spark, base_dir))


def write_subtask_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one CSV file per phase, and return the records that stand in the files."""
    folder = scratch_path(spark, "subtask-csv")
    snapshot_csv.write_subtask_csv(_snapshot(spark, base_dir), folder)
    return snapshot_csv.read_csv_records(spark, folder)


# ---------------------------------------------------------------- extraction and reports

def extract_subtask_snapshot_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtask snapshot rows of every extracted project, rebuilt from the exports."""
    return extraction.extract_subtask_snapshot(
        _issues(spark, base_dir), read_table(spark, base_dir, "tracker_projects"), rules
    )


def extraction_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each day's extraction found and changed, per phase."""
    prepare(spark)
    checkpoint_root(spark)
    return extraction_history.extraction_report(_issues(spark, base_dir), read_table(spark, base_dir, "tracker_projects"))


def progress_history_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The dashboard's main figures at the end of every past day, per phase."""
    prepare(spark)
    checkpoint_root(spark)
    return progress_history.progress_history(
        _issues(spark, base_dir), read_table(spark, base_dir, "tracker_projects"), _plan(spark, base_dir), rules
    )


def overview_report_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                        rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtask KPIs, critical counters and stale count per view."""
    return reports.overview_summary(_snapshot(spark, base_dir), as_of, rules)


def story_forecast_report_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story section summary per view: KPIs, pace and forecast dates."""
    return reports.story_report_summary(_story_inputs(spark, base_dir, rules))


def points_burnup_report_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story-point section summary per view: KPIs, pace and forecast dates."""
    return reports.points_report_summary(_story_inputs(spark, base_dir, rules))


def delivery_dashboard_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                           story_title: str | None = None, category: str | None = None,
                           rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Every headline of the dashboard per phase and lake view, under the cascading filters."""
    return reports.dashboard_summary(
        _snapshot(spark, base_dir), _plan(spark, base_dir), as_of, story_title, category, rules
    )


# ---------------------------------------------------------------- streams

def _run_issue_stream(spark: SparkSession, base_dir: str, rules: DeliveryRules) -> IssueStateStream:
    """Run the issue-state stream over the stored export rows until all have arrived."""
    prepare(spark)
    stream = IssueStateStream(spark, scratch_path(spark, "issue-state"), rules)
    query = stream.start(stream.source(f"{base_dir}/tracker_issues.parquet"), available_now=True)
    query.awaitTermination()
    return stream


def stream_issue_state_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Current state per issue, kept by the streaming upkeep."""
    return _run_issue_stream(spark, base_dir, rules).current()


def stream_daily_deliveries_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Delivered current issues per project and UTC day, kept by the streaming upkeep."""
    return _run_issue_stream(spark, base_dir, rules).daily_deliveries()


def stream_stale_alerts_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stale open critical subtasks of the streamed current state."""
    return _run_issue_stream(spark, base_dir, rules).stale_alerts()


def stream_subtask_snapshot_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The subtask snapshot, kept up to date while export pages arrive."""
    prepare(spark)
    stream = SubtaskSnapshotStream(spark, scratch_path(spark, "snapshot-stream"), read_table(spark, base_dir, "tracker_projects"), rules)
    stream.start(export_pages(spark, f"{base_dir}/tracker_issues.parquet")).awaitTermination()
    return stream.snapshot()


def forecast_backtest_job(spark: SparkSession, base_dir: str, step_days: int = 7,
                          rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Story forecasts replayed at weekly cut-offs, against the actual completion."""
    prepare(spark)
    return backtest.forecast_backtest(
        _issues(spark, base_dir), _plan(spark, base_dir), read_table(spark, base_dir, "tracker_projects"),
        step_days, rules,
    )


# ---------------------------------------------------------------- further delivery views

def weekly_throughput_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Subtasks and story points delivered per view and week."""
    return points.weekly_throughput(_story_inputs(spark, base_dir, rules))


def epic_progress_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Stories, subtasks and delivered subtasks per phase and epic."""
    return subtasks.epic_progress(_snapshot(spark, base_dir), rules)


def plan_slippage_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Finish date against planned date for every plan line of a delivered story."""
    inp = _story_inputs(spark, base_dir, rules)
    return audits.plan_slippage(_plan(spark, base_dir), stories.delivered_stories(inp))


def story_status_board_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                           rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Per story: open, in-progress and delivered subtasks and the oldest open one's age."""
    return subtasks.story_status_board(_snapshot(spark, base_dir), as_of, rules)


def story_cycle_time_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Days from first subtask to delivery, per view and story size."""
    return points.story_cycle_time(_story_inputs(spark, base_dir, rules))


def overdue_stories_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None,
                        rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Planned stories past their date and not finished."""
    return audits.overdue_stories(_snapshot(spark, base_dir), _plan(spark, base_dir), as_of, rules)


def completion_odds_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Odds of finishing by the deadline, per view."""
    return odds.completion_odds(_story_inputs(spark, base_dir, rules))


def suggest_story_links_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The planned story that each snapshot story without a planned id most likely belongs to."""
    return links.suggest_story_links(_snapshot(spark, base_dir), _plan(spark, base_dir), rules)


def left_out_rows_job(spark: SparkSession, base_dir: str, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Snapshot and plan rows that the reports cannot place, per phase and cause."""
    return audits.left_out_rows(_snapshot(spark, base_dir), _plan(spark, base_dir), rules)


def issue_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated versions of every issue, after entering all export runs into a new history table."""
    exports = _issues(spark, base_dir)
    table = IssueVersionTable(spark, scratch_path(spark, "issue-versions"))
    table.apply(exports)
    return table.versions()


def time_in_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long issues stay in each status, per project and issue type."""
    return history.time_in_status(_issues(spark, base_dir))


def cumulative_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues per status at the end of every day."""
    return history.cumulative_flow(_issues(spark, base_dir))


def refresh_from_tracker_job(spark: SparkSession, base_dir: str, snapshot_path: str | None = None,
                             rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """A new snapshot extracted from the exports, and every phase's progress from it.

    It replaces the snapshot at ``snapshot_path``; without a path it gets a folder of its own.
    """
    return reports.refresh_from_tracker(
        _issues(spark, base_dir), read_table(spark, base_dir, "tracker_projects"), _plan(spark, base_dir),
        snapshot_path or scratch_path(spark, "subtask-snapshot"), rules,
    )
