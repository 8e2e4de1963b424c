"""Test model accuracy on held-out synthetic fleet data and model behaviour on edge-case rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline import jobs
from gustline.models import faults
from gustline.models.clusters import FEATURES, cluster_profiles
from gustline.models.weibull import fit_weibull
from gustline.operators.dedupe import select_usable_readings
from gustline.operators.timeline import SKEWED_DAY_SETTING
from gustline.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import make_timestamp, make_df, hourly, make_reading, write_tables

TURBINES = [(n, n % 3, f"Model {n % 2}", 2.0 + n % 2, 3600, None) for n in range(18)]
FAULTS = ["derated", "frozen", "misaligned"]
APRIL_DAY_OFFSET = 31
FORECASTS = ("forecast_power", "previous_day_power")


@pytest.fixture(scope="module")
def fleet() -> dict[str, list[tuple]]:
    """Generate three sites with autocorrelated wind and faults on about 20% of turbine-days."""
    rng = np.random.default_rng(11)
    wind = np.full(3, 8.0)
    readings, inspections = [], []
    for day in range(10, 40):
        day_faults = {n: rng.choice(FAULTS) for n, *_ in TURBINES if rng.random() < 0.2}
        inspections += [
            (day * 100 + n, n, make_timestamp(day).date(), n in day_faults)
            for n, *_ in TURBINES
        ]
        for hour in range(24):
            wind = np.abs(8 + 0.95 * (wind - 8) + rng.normal(0, 0.9, 3))
            for n, site, _, rated_power, *_ in TURBINES:
                fault = day_faults.get(n)
                speed = abs(wind[site] + rng.normal(0, 0.3))
                load = rng.normal(1, 0.02) / (1 + math.exp(rated_power + 5.5 - speed))
                power = rated_power * load * (0.5 if fault == "derated" else 1)
                direction = (
                    int(350 + rng.normal(0, 10) + 35 * (fault == "misaligned")) % 360
                )
                reported_speed = 7.0 if fault == "frozen" else round(speed, 2)
                readings.append(
                    make_reading(
                        make_timestamp(day, hours=hour),
                        round(power, 3),
                        n,
                        reported_speed,
                        direction,
                    )
                )
    return {
        "typed_readings": readings,
        "inspections": inspections,
        "turbines": TURBINES,
    }


@pytest.fixture
def run(spark, tmp_path_factory, fleet):
    def run_job(job, **overrides):
        return job(
            spark,
            write_tables(tmp_path_factory.mktemp("fleet"), **{**fleet, **overrides}),
        )

    return run_job


def table(df):
    return df.toArrow().to_pandas()


def with_power(rows: list[tuple], power: float, time_predicate) -> list[tuple]:
    return [
        (*row[:4], power, *row[5:]) if time_predicate(row[0]) else row for row in rows
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.fault_day_classifier,
        jobs.next_day_power_forecast,
        jobs.power_curve_model,
        jobs.multivariate_anomaly_model,
        jobs.weibull_wind_fit,
        jobs.turbine_behaviour_clusters,
    ],
)
def test_model_output_is_unchanged_by_day_slicing(run, configure, job):
    unsliced_result = run(job).toArrow()
    configure(SKEWED_DAY_SETTING, 0)
    assert_same_rows(run(job), unsliced_result, tolerance=1e-5)


def test_frozen_sensor_is_detected_across_slices(spark, either_layout):
    readings_df = make_df(spark, "typed_readings", hourly([1] * 24))
    (features,) = faults.build_daily_features(
        readings_df, make_df(spark, "turbines", TURBINES)
    ).collect()
    assert features.frozen == pytest.approx(23 / 24)


def test_future_readings_do_not_leak_into_training_features(spark, fleet):
    def build_training_features(readings: list[tuple]):
        input_dfs = make_df(spark, "typed_readings", readings), make_df(
            spark, "turbines", TURBINES
        )
        return faults.build_daily_features(*input_dfs, make_timestamp(31).date()).where(
            "date < '2024-04-01'"
        )

    readings = fleet["typed_readings"]
    idle_april_readings = with_power(
        readings, 0.0, lambda time: time >= make_timestamp(31)
    )
    assert_same_rows(
        build_training_features(idle_april_readings), build_training_features(readings)
    )


def test_forecast_is_robust_to_power_scale_and_outliers(run, fleet):
    scaled_readings = [
        (*row[:4], 100 * row[4], *row[5:]) for row in fleet["typed_readings"]
    ]
    scaled_readings[500] = (
        *scaled_readings[500][:4],
        3.4e38,
        *scaled_readings[500][5:],
    )
    pdf = table(run(jobs.next_day_power_forecast, typed_readings=scaled_readings))
    forecast_mae, baseline_mae = (
        abs(pdf[name] - pdf.avg_power_output).mean() for name in FORECASTS
    )
    assert forecast_mae < baseline_mae


def test_power_curve_predicts_held_out_days_without_leakage(run, fleet):
    result_df = run(jobs.power_curve_model)
    pdf = table(result_df)
    rated_power = 2.0 + pdf.turbine_id % 2
    baseline_residual = (
        pdf.power_output - rated_power * (pdf.power_output / rated_power).mean()
    )

    assert len(pdf) == sum(row[0].day % 5 == 0 for row in fleet["typed_readings"])
    assert pdf.predicted_power.between(0, rated_power).all()
    assert pdf.residual.abs().mean() < 0.3 * baseline_residual.abs().mean()

    modified_readings = with_power(
        fleet["typed_readings"], 1.0, lambda time: time.day % 5 == 0
    )
    rerun_df = run(jobs.power_curve_model, typed_readings=modified_readings)
    assert_same_rows(
        *(df.drop("power_output", "residual") for df in (result_df, rerun_df))
    )


def test_power_curve_predicts_zero_without_training_data(run):
    pdf = table(run(jobs.power_curve_model, typed_readings=hourly([1, 2], day=4)))
    assert pdf.predicted_power.tolist() == [0, 0]


def test_classifier_ranks_faulty_days_higher_without_label_leakage(run, fleet):
    result_df = run(jobs.fault_day_classifier)
    pdf = table(result_df)
    probability = pdf.fault_probability.to_numpy()
    faulty_probs = probability[pdf.fault_found]
    healthy_probs = probability[~pdf.fault_found]

    assert len(pdf) == 9 * len(TURBINES)
    assert (faulty_probs[:, None] > healthy_probs).mean() > 0.95

    flipped_inspections = [
        (*row[:3], row[3] ^ (row[2] >= make_timestamp(APRIL_DAY_OFFSET).date()))
        for row in fleet["inspections"]
    ]
    rerun_df = run(jobs.fault_day_classifier, inspections=flipped_inspections)
    assert_same_rows(result_df.drop("fault_found"), rerun_df.drop("fault_found"))


def test_fault_type_unseen_in_training_ranks_above_healthy_day(spark):
    def make_feature_row(fault_found: bool, **features: float) -> tuple:
        return (fault_found, *(features.get(name, 0.0) for name in faults.FEATURES))

    columns = ["fault_found", *faults.FEATURES]
    # Simulate a spurious correlation: only healthy training days show slight misalignment.
    train_rows = [make_feature_row(True, shortfall=0.4)] * 5 + [
        make_feature_row(False, misaligned=0.01)
    ] * 20
    test_rows = [make_feature_row(False), make_feature_row(True, misaligned=1.0)]
    input_dfs = [
        spark.createDataFrame(rows, columns) for rows in (train_rows, test_rows)
    ]
    healthy_prob, misaligned_prob = table(
        faults.predict_fault_probabilities(*input_dfs)
    ).fault_probability
    assert misaligned_prob > healthy_prob


def test_classifier_handles_single_class_training_data(run, fleet):
    healthy_inspections = [row for row in fleet["inspections"] if not row[3]]
    pdf = table(run(jobs.fault_day_classifier, inspections=healthy_inspections))
    assert len(pdf) > 0 and pdf.fault_probability.between(0, 0.01).all()


def test_forecast_beats_persistence_baseline_without_lookahead(run, fleet):
    result_df = run(jobs.next_day_power_forecast)
    pdf = table(result_df)

    def compute_rmse(forecast) -> float:
        return math.sqrt(((forecast - pdf.avg_power_output) ** 2).mean())

    assert len(pdf) == 9 * len(TURBINES)
    assert compute_rmse(pdf.forecast_power) < 0.95 * compute_rmse(
        pdf.previous_day_power
    )

    modified_readings = with_power(
        fleet["typed_readings"],
        0.0,
        lambda time: time >= make_timestamp(APRIL_DAY_OFFSET + 3),
    )
    rerun_df = run(jobs.next_day_power_forecast, typed_readings=modified_readings)
    within_cutoff = F.col("date") <= make_timestamp(APRIL_DAY_OFFSET + 3).date()
    assert_same_rows(
        *(
            df.where(within_cutoff).drop("avg_power_output")
            for df in (result_df, rerun_df)
        )
    )


def test_forecast_falls_back_to_persistence_without_training_data(run):
    readings = (
        hourly([1, 3], APRIL_DAY_OFFSET)
        + hourly([5], APRIL_DAY_OFFSET + 1)
        + hourly([5], APRIL_DAY_OFFSET + 3)
    )
    pdf = table(run(jobs.next_day_power_forecast, typed_readings=readings))
    assert pdf[["previous_day_power", "forecast_power"]].values.tolist() == [[2, 2]]


def test_impossible_feature_combinations_get_higher_anomaly_scores(run, fleet):
    injected_anomalies = [
        make_reading(
            make_timestamp(20, minutes=1),
            power=2.0,
            turbine=0,
            speed=1.0,
            direction=350,
        ),
        make_reading(
            make_timestamp(20, minutes=2),
            power=0.0,
            turbine=0,
            speed=12.0,
            direction=350,
        ),
    ]
    direction_outlier = make_reading(
        make_timestamp(20, minutes=3), power=1.0, turbine=0, speed=7.5, direction=170
    )
    readings = [*fleet["typed_readings"], *injected_anomalies, direction_outlier]
    pdf = table(run(jobs.multivariate_anomaly_model, typed_readings=readings))
    minute = pdf.timestamp.dt.minute

    assert len(pdf) == len(readings)
    assert pdf.is_anomaly[minute.isin([1, 2])].all()
    assert pdf.is_anomaly.mean() < 0.1
    assert pdf.anomaly_score[minute == 3].item() > pdf.anomaly_score.quantile(0.8)


def test_readings_labelled_faulty_get_higher_anomaly_scores(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    checks_df = spark.read.parquet(f"{data_dir}/reading_checks.parquet").dropna(
        subset="fault_found"
    )
    scored_df = jobs.multivariate_anomaly_model(spark, data_dir)
    labelled_pdf = table(scored_df.join(checks_df, ["turbine_id", "timestamp"]))
    is_faulty = labelled_pdf.fault_found
    ranks = labelled_pdf.anomaly_score.rank()
    assert (ranks[is_faulty].mean() - (is_faulty.sum() + 1) / 2) / (
        ~is_faulty
    ).sum() > 0.7


def test_clustering_converges_on_well_separated_profiles(spark):
    rng = np.random.default_rng(12)
    points = np.concatenate(
        [rng.normal(centre, 0.02, (40, 3)) for centre in (0.1, 0.3, 0.5, 0.9)]
    )
    pdf = table(cluster_profiles(spark.createDataFrame(points.tolist(), FEATURES)))
    centroids = pdf.groupby("cluster_id")[FEATURES].mean().to_numpy()
    distances = np.linalg.norm(pdf[FEATURES].to_numpy()[:, None] - centroids, axis=2)

    assert pdf.cluster_id.value_counts().to_dict() == dict.fromkeys(range(4), 40)
    assert (distances.argmin(axis=1) == pdf.cluster_id).all()


def test_cluster_count_is_limited_by_distinct_profiles(run):
    powers_by_turbine = [[0, 2], [3], [0, 2], [0]]
    readings = [
        row
        for n, powers in enumerate(powers_by_turbine)
        for row in hourly(powers, turbine=n)
    ]
    pdf = table(
        run(jobs.turbine_behaviour_clusters, typed_readings=readings).sort("turbine_id")
    )
    assert pdf[FEATURES].values.tolist() == [[0.5] * 3, [1, 0, 0], [0.5] * 3, [0, 0, 1]]
    assert pdf.cluster_id.tolist() == [1, 2, 1, 0]


def exact_weibull(speeds: np.ndarray) -> tuple[float, float]:
    """Return the maximum likelihood Weibull shape and scale, using bisection on all speeds."""
    log_speeds = np.log(speeds / speeds.max())
    low, high = 1e-3, 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        weights = np.exp(shape * log_speeds)
        too_low = (
            weights * log_speeds
        ).sum() / weights.sum() - log_speeds.mean() < 1 / shape
        low, high = (shape, high) if too_low else (low, shape)
    return shape, speeds.max() * weights.mean() ** (1 / shape)


def test_weibull_fit_maximises_likelihood(spark):
    rng = np.random.default_rng(13)
    eligible_samples = {
        1: 9 * rng.weibull(2, 20_000),
        2: 9 * rng.weibull(0.4, 500),
        3: np.array([5.0] * 99 + [5.01]),
        4: np.array([5.0] * 99 + [0.01]),
        5: np.append(9 * rng.weibull(30, 2_000), 1e6),
    }
    ineligible_samples = {
        6: np.array([5.0] * 40 + [0.0]),
        7: np.append(np.arange(30.0), [np.nan, -1]),
    }
    rows = [
        make_reading(
            make_timestamp(seconds=second), turbine=turbine, speed=float(speed)
        )
        for turbine, speeds in (eligible_samples | ineligible_samples).items()
        for second, speed in enumerate(speeds)
    ]
    readings_df = make_df(spark, "typed_readings", rows + rows[:100])
    fits_pdf = table(fit_weibull(readings_df)).set_index("turbine_id")

    assert sorted(fits_pdf.index) == list(eligible_samples)
    for turbine, speeds in eligible_samples.items():
        expected = [len(speeds), speeds.mean(), *exact_weibull(speeds)]
        assert fits_pdf.loc[turbine].tolist() == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize(
    ("job", "column", "low", "high"),
    [
        (jobs.power_curve_model, "predicted_power", 0, 4),
        (jobs.fault_day_classifier, "fault_probability", 0, 1),
        (jobs.next_day_power_forecast, "forecast_power", 0, 100),
        (jobs.turbine_behaviour_clusters, "cluster_id", 0, 3),
        (jobs.weibull_wind_fit, "weibull_shape", 0.1, 100),
        (jobs.multivariate_anomaly_model, "anomaly_score", 0, 1e30),
    ],
)
def test_model_output_is_in_range_for_edge_case_rows(
    spark, odd_dir, job, column, low, high
):
    pdf = table(job(spark, odd_dir))
    assert len(pdf) > 0 and pdf[column].between(low, high).all()
    if job is jobs.multivariate_anomaly_model:
        assert (
            len(pdf)
            == select_usable_readings(
                read_table(spark, odd_dir, "typed_readings")
            ).count()
        )
