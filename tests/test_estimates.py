"""Test sketches against exact results and ML models against held-out outcomes. All user data is synthetic."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, to_date, when

from stowline.learning import forecast, linkage, queries, removal_risk, segments
from stowline.learning.classifier import fit_classifier
from stowline.plans.queries import unique_user_rollup
from stowline.quality.queries import arrival_lag_quantiles
from stowline.snapshot import read_table
from stowline.sources.expected import QUEUED_EVENTS
from stowline.streaming.queries import stream_approx_unique_users
from tests.support import (
    bag,
    run_duckdb_query,
    make_event,
    make_events_df,
    read_snapshot_rows,
)


def before(events_df, cutoff):
    return events_df.where(to_date("received_at") < cutoff.isoformat())


def test_sketch_rollup_approximates_exact_distinct_counts(spark, snapshot):
    sql = """
        SELECT kind, start, grouping(organization_name) = 1, organization_name, count(*), count(DISTINCT username)
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS kind,
                  unnest([date_trunc('week', received_at), date_trunc('month', received_at), NULL])::DATE AS start
              FROM raw_events WHERE received_at IS NOT NULL AND username IS NOT NULL)
        GROUP BY kind, start, ROLLUP (organization_name)"""
    exact_counts = {row[:5]: row[5] for row in bag(run_duckdb_query(snapshot, sql))}
    rows = unique_user_rollup(spark, snapshot).collect()
    assert len(rows) == len(exact_counts)
    assert {row[:5]: row.approx_users for row in rows} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_streaming_user_estimates_approximate_exact_distinct_counts(
    spark, sample_snapshot
):
    sql = f"""SELECT received_at::DATE, count(*), count(DISTINCT username)
        FROM ({QUEUED_EVENTS}) WHERE received_at IS NOT NULL GROUP BY 1"""
    exact_counts = {
        row[:2]: row[2] for row in bag(run_duckdb_query(sample_snapshot, sql))
    }
    rows = stream_approx_unique_users(spark, sample_snapshot).collect()
    assert {row[:2]: row.approx_users for row in rows} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_lag_quantiles_are_within_rank_error_tolerance(spark, snapshot):
    sql = f"""
        SELECT published_at::DATE AS day, list_sort(list(epoch_us(published_at) - epoch_us(received_at))) AS lags
        FROM ({QUEUED_EVENTS}) WHERE received_at IS NOT NULL AND published_at IS NOT NULL GROUP BY 1"""
    lags_by_day = {
        row["day"]: row["lags"] for row in run_duckdb_query(snapshot, sql).to_pylist()
    }
    rows = arrival_lag_quantiles(spark, snapshot).collect()
    assert sorted(row.publish_day for row in rows) == sorted(lags_by_day)
    for day, count, *estimates, max_lag in rows:
        assert (count, max_lag) == (len(lags_by_day[day]), lags_by_day[day][-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = [
                rank for rank, lag in enumerate(lags_by_day[day], 1) if lag == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, sample_snapshot):
    rows = queries.user_removal_risk(spark, sample_snapshot).collect()
    risk = np.array([row.risk for row in rows])
    removed = np.array([row.removed_later for row in rows])
    assert (np.sign(risk[removed, None] - risk[~removed]).mean() + 1) / 2 >= 0.62
    assert abs(risk.mean() - removed.mean()) <= 0.06


def test_risk_scores_active_accounts_without_data_leakage(spark, snapshot):
    events_df = read_table(spark, snapshot, "raw_events")
    cutoff = date(2024, 3, 4)
    sql = """
        SELECT id, min(received_at) FILTER (event_type = 'user_removed') IS NOT NULL FROM raw_events
        WHERE id <> '' AND received_at < '2024-04-01' GROUP BY id HAVING min(received_at) < '2024-03-04'
            AND count(*) FILTER (event_type = 'user_removed' AND received_at < '2024-03-04') = 0"""
    scored_df = removal_risk.predict_removal_risk(events_df, cutoff)
    assert bag(
        scored_df.where(col("risk").between(0, 1)), "id", "removed_later"
    ) == bag(run_duckdb_query(snapshot, sql))
    assert bag(scored_df, "id", "risk") == bag(
        removal_risk.predict_removal_risk(before(events_df, cutoff), cutoff),
        "id",
        "risk",
    )


def test_forecast_outperforms_historical_mean_baseline(spark, sample_snapshot):
    forecast_pdf = queries.daily_volume_forecast(spark, sample_snapshot).toPandas()
    sql = """SELECT organization_name, count(*) / 70 FROM raw_events
        WHERE received_at >= '2024-01-01' AND received_at < '2024-03-11' GROUP BY 1"""
    baseline = forecast_pdf.organization_name.map(
        dict(list(bag(run_duckdb_query(sample_snapshot, sql))))
    )
    errors = forecast_pdf.predicted_events - forecast_pdf.actual_events
    assert (errors**2).sum() < ((baseline - forecast_pdf.actual_events) ** 2).sum()
    assert (
        errors.groupby(forecast_pdf.forecast_day).sum().abs().sum()
        <= 0.25 * forecast_pdf.actual_events.sum()
    )


def test_forecast_covers_known_organizations_without_data_leakage(spark, snapshot):
    events_df = read_table(spark, snapshot, "raw_events")
    start_date = date(2024, 3, 11)
    sql = """
        SELECT organization_name, day, count(*) FILTER (received_at::DATE = day)
        FROM (SELECT *, DATE '2024-03-11' + unnest(range(14))::INT AS day FROM raw_events)
        WHERE organization_name IS NOT NULL GROUP BY 1, 2 HAVING min(received_at) < '2024-03-11'"""
    forecast_df = forecast.forecast_daily_volume(events_df, start_date)
    assert bag(
        forecast_df.where(col("predicted_events") >= 0).drop("predicted_events")
    ) == bag(run_duckdb_query(snapshot, sql))
    history_only_forecast_df = forecast.forecast_daily_volume(
        before(events_df, start_date), start_date
    )
    assert bag(forecast_df.drop("actual_events")) == bag(
        history_only_forecast_df.drop("actual_events")
    )


def test_forecast_is_robust_to_spikes_and_outages():
    weekly_pattern = [100, 120, 120, 110, 90, 30, 20]
    totals = {day: weekly_pattern[day % 7] for day in range(-70, 0)} | {
        -3: 50_000,
        -12: 0,
    }
    assert forecast.project_totals(totals, 14) == pytest.approx(weekly_pattern * 2)


def test_forecast_uses_full_history():
    totals = dict.fromkeys(range(-140, 0), 100)
    assert forecast.project_totals(totals | {-139: 200}, 7) != pytest.approx(
        forecast.project_totals(totals, 7)
    )


def test_classifier_learns_rare_categories(spark):
    feature = (
        when(col("id") < 30, "rare")
        .otherwise((col("id") % 50).cast("string"))
        .alias("value")
    )
    train_df = spark.range(3000).select(feature, (col("id") < 30).alias("outcome"))
    scored_df = fit_classifier(train_df, ["value"], "outcome")(train_df)
    assert scored_df.where(col("outcome") != (col("probability") > 0.5)).isEmpty()


def test_segments_explain_over_half_of_the_variance(spark, sample_snapshot):
    segments_df = queries.org_segments(spark, sample_snapshot)
    sql = """
        SELECT organization_name, ln(1 + count(*)), ln(1 + count(DISTINCT id)),
            count(*) FILTER (event_type = 'user_added') / count(*),
            count(*) FILTER (event_type = 'user_removed') / count(*)
        FROM raw_events WHERE organization_name IS NOT NULL GROUP BY 1"""
    assert bag(segments_df.drop("segment")) == bag(
        run_duckdb_query(sample_snapshot, sql)
    )
    segments_pdf = segments_df.toPandas()
    features = segments_pdf[list(segments.FEATURES)]
    standardized = (features - features.mean()) / features.std()
    residuals = standardized - standardized.groupby(segments_pdf.segment).transform(
        "mean"
    )
    assert set(segments_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.5 * (standardized**2).sum().sum()


def test_segmentation_handles_fewer_organizations_than_segments(spark):
    events_df = make_events_df(
        spark, [make_event(organization_name=name) for name in ("Acme", "", None)]
    )
    assert bag(
        segments.segment_organizations(events_df), "organization_name", "segment"
    ) == bag([("Acme", 0), ("", 0)])


def test_linkage_matches_accounts_without_shared_email(spark):
    rng = random.Random(8)
    events = [
        make_event(None),
        make_event("", None),
        make_event("nameless", None, username=None),
    ]
    fuzzy_match_people = []

    def add_account(account_id, name, email):
        received_at = str(datetime(2024, rng.randint(1, 3), rng.randint(1, 28)))
        events.append(
            make_event(
                account_id,
                received_at,
                username=name,
                user_email=email,
                organization_name=f"o{rng.random():.1f}",
            )
        )

    for person in range(600):
        first, last = ("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2))
        add_account(
            f"{person}-a",
            f"{first.title()} {last.title()}",
            f"{first}.{last}@work.test",
        )
        if person < 160:
            add_account(f"{person}-b", f"{first}_{last}", f" {first}.{last}@WORK.test")
        elif person < 200:
            add_account(
                f"{person}-b", f"{last}, {first}", f"{first}.{last}77@home.test"
            )
            fuzzy_match_people.append(person)
    for person in range(600, 640):
        add_account(f"{person}-a", "Sam", "desk@work.test")
    name_variants = {
        640: ("Catherine Zola", "Katherine Zola"),
        641: ("Anna Berg", "Anna Bergh"),
    }
    add_account("642-a", "Anna Bergamo", "anna.bergamo@work.test")
    for person, names in name_variants.items():
        for account, name in zip("ab", names, strict=True):
            add_account(
                f"{person}-{account}", name, f"{name.replace(' ', '.')}@{account}.test"
            )

    events_df = make_events_df(spark, events)
    linked_df = linkage.link_accounts(events_df)
    person_by_account = dict(linked_df.select("id", "person_id").collect())
    assert (
        np.mean(
            [
                person_by_account[f"{person}-b"] == f"{person}-a"
                for person in fuzzy_match_people
            ]
        )
        >= 0.9
    )
    assert [person_by_account[f"{person}-b"] for person in name_variants] == [
        "640-a",
        "641-a",
    ]
    assert (
        np.mean(
            [
                account.split("-")[0] != person.split("-")[0]
                for account, person in person_by_account.items()
            ]
        )
        <= 0.01
    )


def test_daily_unique_people_matches_account_linkage(spark, odd_snapshot):
    person_by_account = dict(
        queries.account_linkage(spark, odd_snapshot).select("id", "person_id").collect()
    )
    rows = [row for row in read_snapshot_rows(odd_snapshot, "raw_events") if row["id"]]
    assert set(person_by_account) == {row["id"] for row in rows}
    for day, username_count, account_count, person_count in queries.daily_unique_people(
        spark, odd_snapshot
    ).collect():
        day_rows = [
            row
            for row in rows
            if row["received_at"] and row["received_at"].date() == day
        ]
        assert username_count == len({row["username"] for row in day_rows} - {None})
        assert (account_count, person_count) == (
            len({row["id"] for row in day_rows}),
            len({person_by_account[row["id"]] for row in day_rows}),
        )
