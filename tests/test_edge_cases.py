"""Small hand-built rows that pin down each operator's edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskweave.functions.arrays import pad_ids, threshold, top_class
from riskweave.operators.cutoff import hot_keys
from riskweave.operators import assemble as asm
from riskweave.operators import features as fe
from riskweave.operators import ranking
from riskweave.operators import sequences as sq
from riskweave.operators.cutoff import point_in_time_join
from riskweave.operators.ranking import first_share_split, global_positions
from riskweave.sources.risk_tables import SCHEMAS
from tests.compare import assert_same_rows

BANK = SCHEMAS["bank_detail"]
BROWSE = SCHEMAS["browse_history"]
BILL = SCHEMAS["bill_detail"]
LOANS = SCHEMAS["loan_time"]


def bill_row(user, ts, bank, status, measures=None):
    values = measures or [1.0] * 11
    return (user, ts, bank, *values, status)


def test_cutoff_keeps_unknown_and_equal_times(spark):
    events = spark.createDataFrame([("1", t, 0, 1.0, 0) for t in (0, 99, 100, 101)], BANK)
    loans = spark.createDataFrame([("1", 100)], LOANS)
    kept = sorted(r.ts for r in point_in_time_join(events, loans).collect())
    assert kept == [0, 99, 100]


def test_cutoff_pairs_each_loan_and_drops_users_without_one(spark):
    events = spark.createDataFrame([("1", 50, 0, 1.0, 0), ("2", 50, 0, 1.0, 0)], BANK)
    loans = spark.createDataFrame([("1", 60), ("1", 70)], LOANS)
    rows = point_in_time_join(events, loans).collect()
    assert sorted((r.user_id, r.loan_ts) for r in rows) == [("1", 60), ("1", 70)]


def test_salted_join_equals_broadcast_join(spark):
    rows = [("hot", t, t % 2, float(t), 0) for t in range(1, 200)] + [("cold", 5, 1, 2.0, 0)]
    events = spark.createDataFrame(rows, BANK)
    loans = spark.createDataFrame([("hot", 150), ("hot", 300), ("cold", 10)], LOANS)
    plain = fe.bank_features(events, loans, max_broadcast_bytes=2**63).collect()
    salted = fe.bank_features(events, loans, max_broadcast_bytes=0, rows_per_task=10).collect()
    assert_same_rows(salted, plain)


def test_group_moments_population_and_empty_groups(spark):
    rows = [("1", 1, 0, 1.0, 0), ("1", 2, 0, 3.0, 0), ("2", 1, 1, None, 0)]
    out = {(r.user_id, r.txn_type): r for r in fe.group_moments(spark.createDataFrame(rows, BANK)).collect()}
    assert (out[("1", 0)].n, out[("1", 0)].mean, out[("1", 0)].variance, out[("1", 0)].std) == (2, 2.0, 1.0, 1.0)
    assert (out[("2", 1)].n, out[("2", 1)].mean, out[("2", 1)].variance) == (0, 0.0, 0.0)


def test_bank_segments(spark):
    rows = [("1", 10, 0, 12.5, 0), ("1", 10, 1, 12.5, 0), ("2", 10, 1, 7.0, 1)]
    loans = spark.createDataFrame([("1", 100), ("2", 100)], LOANS)
    out = {r.user_id: r for r in fe.bank_features(spark.createDataFrame(rows, BANK), loans).collect()}
    one = out["1"]
    assert (one.income_sum, one.income_count, one.income_mean, one.spend_sum, one.spend_count) == (12.5, 1, 12.5, 12.5, 1)
    assert (one.salary_count, one.salary_sum, one.income_var) == (0, 0.0, 0.0)
    two = out["2"]
    assert (two.salary_count, two.salary_sum, two.spend_count) == (1, 7.0, 0)


def test_all_events_after_cutoff(spark):
    loans = spark.createDataFrame([("1", 100)], LOANS)
    bank = spark.createDataFrame([("1", 200, 0, 1.0, 0)], BANK)
    bills = spark.createDataFrame([bill_row("1", 200, 3, 0)], BILL)
    browse = spark.createDataFrame([("1", 200, 5, 2)], BROWSE)
    assert fe.bank_features(bank, loans).count() == 0
    assert fe.bill_features(bills, loans).count() == 0
    hist = fe.browse_histogram(browse, loans).collect()
    assert [(r.user_id, r.histogram) for r in hist] == [("1", [])]


def test_bill_status_two_counts_but_has_no_statistics(spark):
    loans = spark.createDataFrame([("1", 100)], LOANS)
    bills = spark.createDataFrame([bill_row("1", 50, 4, 2, [5.0] * 11)], BILL)
    row = fe.bill_features(bills, loans).collect()[0].asDict()
    assert (row["bill_count"], row["bank_count"]) == (1, 1)
    stats = [v for k, v in row.items() if k.startswith("s")]
    assert len(stats) == 88 and all(v == 0.0 for v in stats)


def test_bill_sample_values(spark):
    m1 = [18.626118, 18.661937, 20.664418, 18.905766, 17.847133, 1.0, 0.0, 0.0, 0.0, 0.0, 19.971271]
    m2 = [18.905766, 18.909954, 20.664418, 19.113305, 17.911506, 1.0, 0.0, 0.0, 0.0, 0.0, 19.971271]
    loans = spark.createDataFrame([("1", 100)], LOANS)
    bills = spark.createDataFrame([bill_row("1", 10, 6, 0, m1), bill_row("1", 20, 6, 0, m2)], BILL)
    row = fe.bill_features(bills, loans).collect()[0]
    assert (row.bill_count, row.bank_count) == (2, 1)
    assert row.s0_prev_bill_amount_sum == pytest.approx(37.531884)
    assert row.s0_prev_bill_amount_var == pytest.approx(0.019550750976, rel=1e-6)
    assert row.s0_credit_limit_std == pytest.approx(0.0, abs=1e-12)
    assert row.s1_prev_bill_amount_sum == 0.0


def test_histogram_product_collides_and_pair_index_does_not(spark):
    loans = spark.createDataFrame([("1", 100)], LOANS)
    browse = spark.createDataFrame([("1", 10, 150, 2), ("1", 10, 100, 3)], BROWSE)
    prod = fe.browse_histogram(browse, loans).collect()[0].histogram
    pair = fe.browse_histogram(browse, loans, index=fe.pair_index()).collect()[0].histogram
    assert [tuple(e) for e in prod] == [(300, 2)]
    assert [tuple(e) for e in pair] == [(1203, 1), (1802, 1)]


def test_profile_values_not_positions_and_smallest_tuple(spark):
    rows = [("6346", 3, 0, 2, 2, 1), ("6346", 3, 0, 2, 2, 1), ("7", 4, 1, 1, 1, 1), ("7", 2, 5, 5, 5, 5)]
    prof = spark.createDataFrame(rows, SCHEMAS["user_info"])
    out = {r.user_id: tuple(r)[1:] for r in fe.profile_features(prof).collect()}
    assert out == {"6346": (3.0, 0.0, 2.0, 2.0, 1.0), "7": (2.0, 5.0, 5.0, 5.0, 5.0)}


def test_assemble_missing_block_markers(spark):
    prof = spark.createDataFrame([("p", 1.0, 2.0, 3.0, 4.0, 5.0)], "user_id string, attr_1 double, attr_2 double, attr_3 double, attr_4 double, attr_5 double")
    loans = spark.createDataFrame([("b", 100)], LOANS)
    bank = fe.bank_features(spark.createDataFrame([("b", 10, 0, 2.0, 0)], BANK), loans)
    bill = fe.bill_features(spark.createDataFrame([], BILL), loans)
    rows = {r.user_id: r for r in asm.assemble_features(prof, bill, bank).collect()}
    p = [tuple(e) for e in rows["p"].features]
    assert rows["p"].loan_ts is None
    assert p == [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0), (6, 0.0), (100, 0.0)]
    b = [tuple(e) for e in rows["b"].features]
    assert b[:2] == [(0, 0.0), (6, 0.0)] and [i for i, _ in b[2:]] == list(range(100, 115))


def test_bill_layout_indices():
    idx = [i for i, _ in asm.bill_columns()]
    assert idx[:2] == [6, 7] and idx[2:6] == [12, 13, 14, 15] and idx[-1] == 99
    assert len(idx) == 90 and sorted(idx) == idx and not set(idx) & {5, 8, 9, 10, 11}


def test_sequence_order_and_ties(spark):
    browse = spark.createDataFrame([("1", 10, 5, 1), ("1", 12, 1, 2), ("1", 0, 3, 7), ("1", 0, 3, 10)], BROWSE)
    assert sq.behavior_sequences(browse).collect()[0].tokens == ["10", "7", "2", "1"]
    assert sq.recent_first_sequences(browse).collect()[0].tokens == ["2", "1", "7", "10"]


def test_sequence_heads_match_whole_sequences(spark):
    rows = [("hot", t, t % 7, t % 12) for t in range(1, 400)] + [("cold", 3, 1, 4)]
    browse = spark.createDataFrame(rows, BROWSE)
    whole = {r.user_id: r.tokens for r in sq.behavior_sequences(browse).collect()}
    heads = {r.user_id: (r.tokens, r.length) for r in sq.sequence_heads(browse, n=50, rows_per_task=20).collect()}
    for user, tokens in whole.items():
        assert heads[user] == (tokens[:50], len(tokens))


def test_frequency_threshold_and_sentinel_once(spark):
    rows = [("1", t, 1, 3) for t in range(4)] + [("1", t, 1, 4) for t in range(5)]
    browse = spark.createDataFrame(rows, BROWSE)
    vocab = sq.frequency_vocabulary(browse)
    assert [(r["token"], r["count"]) for r in vocab.collect()] == [("4", 5)]
    with_unk = sq.add_unknown_token(vocab)
    assert sorted((r["token"], r["count"]) for r in with_unk.collect()) == [("4", 5), ("UNKNOWN", 1)]
    again = sq.add_unknown_token(with_unk)
    assert again.where(F.col("token") == "UNKNOWN").count() == 1


def test_indexed_vocabulary_ids(spark):
    vocab = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("UNKNOWN", 1)], "token string, count long")
    ids = {r.token: r.token_id for r in sq.indexed_vocabulary(vocab).collect()}
    assert ids == {"<pad>": 0, "c": 1, "a": 2, "b": 3, "UNKNOWN": 4}


def test_encode_keeps_every_row(spark):
    vocab = spark.createDataFrame([("a", 5, 1), ("UNKNOWN", 1, 2)], "token string, count long, token_id int")
    rows = [("u", ["a"]), ("u", ["a"]), ("v", []), ("w", None), ("x", [None, "a"]), ("x", ["a", None])]
    out = sq.encode_tokens(spark.createDataFrame(rows, "user_id string, tokens array<string>"), vocab).collect()
    assert sorted((r.user_id, str(r.ids)) for r in out) == [
        ("u", "[1]"), ("u", "[1]"), ("v", "[]"), ("w", "None"), ("x", "[1, 2]"), ("x", "[2, 1]"),
    ]


def test_pieces_join_to_the_whole_sequence(spark):
    rows = [("u", t // 3, t % 7, t % 12) for t in range(57)] + [("v", 1, 2, 3)]
    browse = spark.createDataFrame(rows, "user_id string, ts long, behavior int, sub_behavior int").repartition(3)
    whole = {r.user_id: r.tokens for r in sq.behavior_sequences(browse).collect()}
    pieces = sorted(sq.sequence_pieces(browse, 10).collect(), key=lambda r: (r.user_id, r.piece))
    for user, tokens in whole.items():
        own = [r for r in pieces if r.user_id == user]
        assert [r.piece for r in own] == list(range(1, len(own) + 1)) and {r.length for r in own} == {len(tokens)}
        assert sum((r.tokens for r in own), []) == tokens and all(len(r.tokens) == 10 for r in own[:-1])


def test_pieces_are_dealt_to_more_tasks_as_events_grow(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    browse = spark.range(2000).selectExpr("cast(id % 200 as string) user_id", "id ts", "1 behavior", "cast(id % 9 as int) sub_behavior")
    pieces = sq.sequence_pieces(browse, 5).select("user_id", F.spark_partition_id().alias("task")).collect()
    assert len(pieces) == 400 and len({r.task for r in pieces}) > 8


def test_pieces_of_one_user_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    browse = spark.range(2000).selectExpr("'u' user_id", "id ts", "1 behavior", "cast(id % 9 as int) sub_behavior")
    pieces = sq.sequence_pieces(browse, 5).select("length", F.spark_partition_id().alias("task")).collect()
    assert len(pieces) == 400 and {r.length for r in pieces} == {2000} and len({r.task for r in pieces}) > 8


def test_every_hot_key_is_split(spark):
    events = spark.range(3000).selectExpr("cast(id % 300 as string) as user_id", "id as ts")
    assert hot_keys(events, "user_id", rows_per_task=4).where("_n_salts = 3").count() == 300


def test_encode_and_unknown_share(spark):
    vocab = spark.createDataFrame([("<pad>", 0, 0), ("a", 5, 1), ("UNKNOWN", 1, 2)], "token string, count long, token_id int")
    seqs = spark.createDataFrame(
        [("keep", ["a", "x", "a", "y", "a"]), ("drop", ["x", "a", "y", "z", "a"])], "user_id string, tokens array<string>"
    )
    enc = sq.encode_tokens(seqs, vocab)
    assert {r.user_id: r.ids for r in enc.collect()} == {"keep": [1, 2, 1, 2, 1], "drop": [2, 1, 2, 2, 1]}
    kept = sq.filter_unknown_share(enc, vocab).collect()
    assert [r.user_id for r in kept] == ["keep"]


def test_pad_and_truncate(spark):
    df = spark.createDataFrame([([7, 8],), ([1, 2, 3, 4, 5, 6],)], "ids array<int>")
    assert [r.p for r in df.select(pad_ids("ids", 4).alias("p")).collect()] == [[0, 0, 7, 8], [3, 4, 5, 6]]


def test_threshold_and_top_class(spark):
    df = spark.createDataFrame([(0.5, [0.2, 0.4, 0.4]), (0.6, [0.9, 0.1, 0.0])], "s double, p array<double>")
    cls, conf = top_class("p")
    out = df.select(threshold("s").alias("t"), cls.alias("c"), conf.alias("m")).collect()
    assert [tuple(r) for r in out] == [(0, 1, 0.4), (1, 0, 0.9)]


def test_global_positions_and_split(spark):
    df = spark.range(10).repartition(4).withColumn("k", F.col("id") * 7 % 10)
    ordered = first_share_split(global_positions(df, [F.col("k")]))
    rows = sorted(ordered.collect(), key=lambda r: r.position)
    assert [r.k for r in rows] == list(range(10)) and [r.position for r in rows] == list(range(1, 11))
    assert [r.split for r in rows].count("train") == 6


# Invented lines, each broken in its own way.
BAD_LISTINGS = [
    '{"image_paths": ["full/a.jpg"], "view_sales": "12"},,',
    '{"image_paths": ["full/a.jpg"], "view_sales": "12"} xyz',
    '{"image_paths": ["full/a.jpg"], "view_sales": "12"}{"image_paths": ["full/b.jpg"], "view_sales": "1"}',
    '{"image_paths": ["full/a.jpg"], "view_sales": "12"},{"image_paths": ["full/b.jpg"], "view_sales": "1"}',
    "{'image_paths': ['full/a.jpg'], 'view_sales': '12'}",
    '{"image_paths": [{"p": "full/a.jpg"}], "view_sales": "12"}',
    '{"image_paths": ["full/a.jpg"], "view_sales": "1.2"}',
    '["full/a.jpg", "12345"]',
]
