"""Reports on risk models, behaviour and images: hand-made rows with known answers, and laws on the given tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskweave import jobs
from riskweave.operators import features as fe
from riskweave.operators import paths, periods
from riskweave.plans import source_value
from riskweave.plans.feature_signal import overdue_signal
from riskweave.session import scratch_path

SIGNAL_ROWS = "label int, features array<struct<index int, value double>>"


def test_signal_of_one_feature(spark):
    rows = spark.createDataFrame([(1, [(3, 3.0)]), (1, [(3, 1.0)]), (0, [(3, 1.0)]), (0, [(9, 2.0)])], SIGNAL_ROWS)
    found = {r["index"]: (r["nonzero_rows"], r["auc"]) for r in overdue_signal(rows).collect()}
    assert found == {3: (3, 0.875), 9: (1, 0.25)}
    assert [r["auc"] for r in overdue_signal(rows.where("label = 1")).collect()] == [None]


def test_signal_equals_all_pairs(spark):
    draw = random.Random(4)
    rows = [(draw.randint(0, 1), [(i, float(draw.randint(-2, 3))) for i in range(5) if draw.random() < 0.7]) for _ in range(200)]
    for r in overdue_signal(spark.createDataFrame(rows, SIGNAL_ROWS)).collect():
        values = [(label, dict(entries).get(r["index"], 0.0)) for label, entries in rows]
        wins = [(a > b) + (a == b) / 2 for x, a in values if x for y, b in values if not y]
        assert r["auc"] == pytest.approx(sum(wins) / len(wins))


def test_late_bill_changes_twelve_periods(spark):
    schema = "user_id string, ts long, bank_id int"
    bills = [("a", 2280 * periods.MONTH + 5, 3), ("a", 2285 * periods.MONTH, 3), ("a", 2285 * periods.MONTH, 40_000), ("a", 0, 7)]
    bills += [("a", (2290 + i) * periods.MONTH, 3) for i in range(8)]

    def answers(rows: list) -> dict:
        found = periods.bank_relations(periods.monthly_banks(spark.createDataFrame(rows, schema)))
        return {r["period"]: (r["bill_count"], r["bank_count"]) for r in found.collect()}

    before, after = answers(bills), answers([*bills, ("a", 2280 * periods.MONTH, 4)])
    assert before[2280] == (1, 1)
    assert before[2285] == (3, 2)
    assert {p for p in before if before[p] != after[p]} == {p for p in before if p <= 2291}


def test_windows_of_daily_sketches(spark):
    draw = random.Random(6)
    events = [(draw.choice([0, 5, 40, 41, 75]) * periods.DAY + draw.randrange(9), int(draw.paretovariate(1)) % 300, 1) for _ in range(4000)]
    days = periods.daily_codes(spark.createDataFrame(events, "ts long, behavior int, sub_behavior int"))
    found = {(r["day"], r["code"]): (r["count"], r["events"]) for r in periods.frequent_codes(days).collect()}
    expected = {}
    known = [(ts // periods.DAY, behavior * 12 + 1) for ts, behavior, _ in events if ts > 0]
    for day in {d for d, _ in known}:
        codes = [c for d, c in known if day - 29 <= d <= day]
        expected |= {(day, c): (codes.count(c), len(codes)) for c in set(codes) if codes.count(c) >= 0.005 * len(codes)}
    assert found == expected


def test_neighbours_across_pieces(spark, monkeypatch):
    draw = random.Random(9)
    codes = [draw.randrange(4) for _ in range(300)]
    browse = spark.createDataFrame([("a", 1000 * i, c, 1) for i, c in enumerate(codes)], "user_id string, ts long, behavior int, sub_behavior int")
    monkeypatch.setattr(paths, "_PIECE", 7)
    expected: dict = {}
    for i, a in enumerate(codes):
        for b in codes[max(0, i - 5) : i] + codes[i + 1 : i + 6]:
            expected[a, b] = expected.get((a, b), 0) + 1
    assert {(r["a"], r["b"]): r["n"] for r in paths.neighbour_counts(browse).collect()} == expected


def test_calibrated_probabilities(spark, data_root):
    rows = jobs.calibrated_risk_scores(spark, f"{data_root}/sf0.01").toPandas()
    held_out, unknown = (rows[rows["part"] == x] for x in ("calibration", "scoring"))
    assert len(held_out) and len(unknown)
    assert unknown["label"].isna().all()
    assert held_out["probability"].mean() == pytest.approx(held_out["label"].mean())
    assert ((rows["probability"] >= 0) & (rows["probability"] <= 1)).all()
    assert (rows.sort_values(["score", "probability"])["probability"].diff().fillna(0) > -1e-12).all()
    raw, fitted = (((held_out[c] - held_out["label"]) ** 2).mean() for c in ("score", "probability"))
    assert fitted <= raw


def test_recrawled_and_labelled_images_are_all_that_are_listed(spark, data_root):
    base = f"{data_root}/sf0.01"
    lost = jobs.images_to_recrawl(spark, base).select("image_name")
    kept = jobs.join_image_labels(spark, base).select(F.element_at(F.split("path", "/"), -1).alias("image_name")).distinct()
    listed = jobs.dedupe_listing_labels(spark, base).select("image_name")
    both = sorted(r[0] for r in lost.union(kept).collect())
    assert both == sorted(r[0] for r in listed.collect())
    assert set(jobs.images_to_recrawl(spark, base).toPandas()["reason"]) == {"missing", "unreadable"}


def test_runs_of_tokens_are_counted(spark):
    browse = spark.createDataFrame([("a", 10 * i, 1, c) for i, c in enumerate([1, 2, 1, 2])] + [("b", 5, 1, 3)], "user_id string, ts long, behavior int, sub_behavior int")
    found = {r["user_id"]: sorted(x["value"] for x in r["runs"]) for r in source_value.token_run_counts(browse).collect()}
    assert found == {"a": [1, 1, 1, 2, 2, 2], "b": [1]}


def test_sources_are_judged_on_the_same_loans(spark):
    """The label of these made-up loans follows from the order of two pages, which only the sequence shows."""
    draw = random.Random(3)
    rows, events = [], []
    for i in range(400):
        label = draw.randint(0, 1)
        rows.append((f"u{i}", 1, label, [(0, float(draw.randint(0, 5))), (100, 0.0)]))
        events += [(f"u{i}", 10 * k, 1, code) for k, code in enumerate([4, 5, 6] if label else [6, 5, 4])]
    rows = spark.createDataFrame(rows, f"user_id string, loan_ts long, {SIGNAL_ROWS}")
    browse = spark.createDataFrame(events, "user_id string, ts long, behavior int, sub_behavior int")
    seen = fe.browse_histogram(browse, rows.select("user_id", "loan_ts"))
    found = {r["source"]: r for r in source_value.model_by_source(rows, seen, browse, scratch_path(spark, "sources")).collect()}
    assert {(r["train_rows"], r["test_rows"]) for r in found.values()} == {(300, 100)}
    assert found["sequence"]["test_auc"] == found["all"]["test_auc"] == 1.0
    assert found["bank"]["test_auc"] == 0.5 and 0.3 < found["profile"]["test_auc"] < 0.7
    lacking = source_value.model_by_source(rows.where("label = 1"), seen, browse, scratch_path(spark, "sources"))
    assert {r["test_auc"] for r in lacking.collect()} == {None}


def test_source_report_uses_the_baseline_split(spark, data_root):
    base = f"{data_root}/sf0.01"
    split = {r["split"]: r["count"] for r in jobs.baseline_training(spark, base).groupBy("split").count().collect()}
    found = jobs.overdue_model_by_source(spark, base).collect()
    assert {(r["train_rows"], r["test_rows"]) for r in found} == {(split["train"], split["test"])}
