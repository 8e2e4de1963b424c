"""Batch and streaming job entry points. Each `job(spark, data_dir)` returns a DataFrame."""

from gustline.anomalies.backtest import anomaly_rule_backtest
from gustline.anomalies.baselines import median_based_anomalies, trailing_week_anomalies
from gustline.anomalies.clipping import sigma_clipped_baseline
from gustline.anomalies.daily import (
    anomaly_summary_join,
    daily_baseline,
    flag_anomalies,
    scoring_order_differences,
    top_anomalous_turbines,
)
from gustline.anomalies.events import (
    anomalies_during_service,
    anomaly_episodes,
    stuck_sensor_runs,
    turbine_stoppages,
)
from gustline.anomalies.peers import peer_deviation, underperformance_alarms
from gustline.fleet.availability import (
    gap_interpolation,
    outage_incidents,
    reporting_gaps,
    sensor_downtime,
)
from gustline.fleet.energy import daily_energy, lost_energy_by_cause
from gustline.fleet.register import registry_mismatches
from gustline.fleet.sketches import approx_power_quantiles, approx_reporting_turbines
from gustline.fleet.summaries import (
    fleet_rollup,
    local_day_summary,
    other_feed_daily_scores,
    period_summary,
)
from gustline.fleet.trailing import trailing_24h_summary
from gustline.fleet.wind import (
    circular_wind_direction,
    power_curve_bins,
    vane_misalignment,
    wind_rose,
)
from gustline.models.clusters import turbine_behaviour_clusters
from gustline.models.faults import fault_day_classifier
from gustline.models.forecast import next_day_power_forecast
from gustline.models.power_curve import power_curve_model
from gustline.models.unusual import multivariate_anomaly_model
from gustline.models.weibull import weibull_wind_fit
from gustline.plans.daily_run import (
    arrival_audit_trail,
    daily_run_alerts,
    daily_run_end_to_end,
    daily_run_metrics,
    recovery_run_end_to_end,
    stream_batch_metrics,
)
from gustline.plans.history import history_merge
from gustline.plans.late_data import (
    late_data_flag_changes,
    late_data_refresh,
    late_refresh_by_bucket,
    summary_revision_history,
)
from gustline.plans.sites import site_columns_run
from gustline.plans.views import (
    anomaly_report,
    rule_quarantine,
    turbine_daily_summary,
    validated_bounds_first,
    validated_readings,
)
from gustline.quality.accounting import expectation_metrics, stage_counts
from gustline.quality.casts import (
    approx_frequent_bad_values,
    incomplete_rows,
    null_profile,
    typed_columns,
)
from gustline.quality.deliveries import (
    clock_faults,
    delivery_completeness,
    delivery_lateness,
    resent_files,
)
from gustline.quality.duplicates import dedupe_readings, duplicate_key_report
from gustline.quality.files import (
    csv_batch_profile,
    csv_batch_scan,
    drifted_file_recovery,
    schema_pinning_check,
)
from gustline.quality.overwrites import successive_deliveries
from gustline.quality.quarantine import (
    quarantine_reason_trend,
    quarantine_replay,
    quarantine_review_sample,
)
from gustline.quality.rule_sets import dropped_rows, rule_set_filter
from gustline.quality.runs import run_log_flow_counts, run_log_rule_failures
from gustline.quality.volumes import flooding_turbines, landed_volumes
from gustline.streaming.arrivals import stream_arrival_anomalies, stream_dedupe_readings
from gustline.streaming.cleansing import cast_quarantine, cleansed_readings
from gustline.streaming.ingest import raw_landing_ingest, refused_files
from gustline.streaming.sessions import stream_reporting_sessions
from gustline.streaming.status import invalid_row_alerts, stream_latest_reading
from gustline.streaming.summaries import (
    stream_daily_summary_upsert,
    stream_sliding_group_power,
)

__all__ = sorted(name for name in dir() if not name.startswith("_"))
