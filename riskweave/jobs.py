"""Table-level jobs: each reads the input tables under ``base`` and returns its result.

These are the entry points a scheduler calls. Jobs that write files put them in a fresh
folder below ``spark.checkpoint.dir`` and return what they wrote, read back through Spark.
Tables are Parquet files named ``<table>.parquet`` under ``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import pad_ids, top_class
from riskweave.operators import assemble as asm
from riskweave.operators import features as fe
from riskweave.operators import images as im
from riskweave.operators import paths, periods
from riskweave.operators import sequences as sq
from riskweave.operators import sweep
from riskweave.operators.cutoff import point_in_time_join as pit_join
from riskweave.operators.ranking import first_share_split, global_positions, md5_order_key
from riskweave.plans import calibration, drift, feature_signal, image_job, model_selection, models, patch_classifier, risk_job, sequence_job, source_value
from riskweave.session import scratch_path, stored
from riskweave.sources import images as img_src
from riskweave.sources import delimited, listings, scores, sequence_text, sparse_text
from riskweave.sources.risk_tables import RiskInputs, is_valid

LABEL_SPLIT_SEED = 7


def _inputs(spark: SparkSession, base: str) -> RiskInputs:
    return RiskInputs(spark, base)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


# Credit-risk feature blocks ---------------------------------------------------------------


def point_in_time_join(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    joined = pit_join(inp.raw("bank_detail"), inp.cutoffs)
    return joined.select("user_id", "loan_ts", "ts", "txn_type", "amount", "is_salary")


def group_moments(spark: SparkSession, base: str) -> DataFrame:
    return fe.group_moments(_inputs(spark, base).raw("bank_detail"))


def bank_features(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    return fe.bank_features(inp.valid("bank_detail"), inp.cutoffs)


def bank_feature_history(spark: SparkSession, base: str) -> DataFrame:
    """Bank block of every user after each change, pooled account included, with its period of validity."""
    pooled = _table(spark, base, "pooled_bank_detail")
    return sweep.bank_feature_history(pooled.where(is_valid("bank_detail")))


def bill_counts(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    return fe.bill_counts(inp.valid("bill_detail"), inp.cutoffs)


def bill_features(spark: SparkSession, base: str) -> DataFrame:
    """Bill block per user and loan: counts and measure statistics as (index, value) pairs."""
    inp = _inputs(spark, base)
    block = asm.bill_entries(fe.bill_features(inp.valid("bill_detail"), inp.cutoffs))
    local = F.transform("bill_e", lambda e: F.struct((e["index"] - asm.BILL_OFFSET).cast("int").alias("index"), e["value"].alias("value")))
    return block.select("user_id", "loan_ts", local.alias("entries"))


def bank_relations_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Bills and distinct banks of each user over the trailing year, from monthly summaries that are stored first."""
    months = periods.monthly_banks(_inputs(spark, base).valid("bill_detail"))
    return periods.bank_relations(stored(months, scratch_path(spark, "monthly-banks")))


def frequent_behaviors_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent browsing codes of every 30 days, from daily sketches that are stored first."""
    days = periods.daily_codes(_inputs(spark, base).valid("browse_history"))
    return periods.frequent_codes(stored(days, scratch_path(spark, "daily-codes")))


def overdue_behavior_paths(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of browsing behaviours with the users who took them and went overdue."""
    inp = _inputs(spark, base)
    return paths.overdue_paths(inp.valid("browse_history"), inp.labels)


def similar_behaviors(spark: SparkSession, base: str) -> DataFrame:
    """How alike the surroundings of every two browsing behaviours are."""
    return paths.similar_behaviors(_inputs(spark, base).valid("browse_history"))


def browse_histogram(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    return fe.browse_histogram(inp.valid("browse_history"), inp.cutoffs)


def collision_free_browse_histogram(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    return fe.browse_histogram(inp.valid("browse_history"), inp.cutoffs, index=fe.pair_index())


def profile_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.profile_features(_inputs(spark, base).valid("user_info"))


def offset_feature_block(spark: SparkSession, base: str) -> DataFrame:
    block = bank_features(spark, base)
    return asm.offset_feature_block(block, ["user_id", "loan_ts"], asm.bank_columns(), asm.BANK_OFFSET)


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    return risk_job.feature_rows(spark, base)


def sum_by_key(spark: SparkSession, base: str) -> DataFrame:
    return fe.sum_by_key(_inputs(spark, base).raw("bank_detail"))


def risk_features_with_browse(spark: SparkSession, base: str) -> DataFrame:
    return risk_job.feature_rows(spark, base, with_browse=True)


# Credit-risk jobs and their text formats --------------------------------------------------


def risk_features_score(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "risk-features-score")
    return risk_job.run_feature_job(spark, base, out, mode="score").rows


def risk_features_train(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "risk-features-train")
    result = risk_job.run_feature_job(spark, base, out, mode="train")
    print(f"training rows: {result.n_rows}")
    return result.rows


def risk_features_restart(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The scoring job in resumable mode: committed stages are kept on a restart."""
    out = output or scratch_path(spark, "risk-features-restart")
    return risk_job.run_feature_job(spark, base, out, mode="score", resume=True).rows


def sink_sparse_features(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "sparse-features")
    sparse_text.write_sparse_text(risk_job.feature_rows(spark, base), out, "user_id")
    return spark.read.text(out).select(F.col("value").alias("line"))


def scan_sparse_features(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "sparse-train")
    result = risk_job.run_feature_job(spark, base, out, mode="train")
    return sparse_text.scan_sparse_features(spark, result.lines_path)


def preview_and_count(spark: SparkSession, base: str) -> DataFrame:
    rows = risk_job.labelled_rows(risk_job.feature_rows(spark, base), _inputs(spark, base).labels)
    return risk_job.preview_and_count(rows)


def scan_risk_tables(spark: SparkSession, base: str) -> DataFrame:
    return risk_job.scan_risk_tables(spark, base, scratch_path(spark, "risk-tables"))


def scan_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the text export per file: all, valid and quarantined."""
    written = delimited.load_export(_table(spark, base, "risk_lines"), scratch_path(spark, "risk-export"))
    return delimited.count_lines(written)


def risk_features_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows of the text export, with labels for the train files."""
    rows, n_train = risk_job.run_export_job(spark, _table(spark, base, "risk_lines"), scratch_path(spark, "export-features"))
    print(f"training rows: {n_train}")
    return rows


def risk_features_hot_account(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows from the logs of the desk that books one pooled account."""
    pooled = {name: _table(spark, base, f"pooled_{name}") for name in ("bank_detail", "bill_detail")}
    return risk_job.feature_rows(spark, base, tables=pooled)


def scoring_population_drift(spark: SparkSession, base: str) -> DataFrame:
    """Every feature's distance between labelled users and those to be scored."""
    rows = risk_job.run_feature_job(spark, base, scratch_path(spark, "drift-features")).rows
    return drift.population_drift(rows, _inputs(spark, base).labels)


def log_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return risk_job.log_quality_report(spark, base)


# Credit-risk models -----------------------------------------------------------------------


def _training_lines(spark: SparkSession, base: str, name: str) -> risk_job.FeatureJobResult:
    return risk_job.run_feature_job(spark, base, scratch_path(spark, name), mode="train")


def boosted_tree_training(spark: SparkSession, base: str) -> DataFrame:
    train = _training_lines(spark, base, "boosted-train")
    return models.train_boosted_trees(spark, train.lines_path, scratch_path(spark, "boosted-model"))


def risk_batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    train = _training_lines(spark, base, "boosted-train")
    model_path = scratch_path(spark, "boosted-model")
    models.train_boosted_trees(spark, train.lines_path, model_path)
    score = risk_job.run_feature_job(spark, base, scratch_path(spark, "risk-score"), mode="score")
    return models.score_feature_rows(spark, score.rows, model_path, scratch_path(spark, "risk-scores"))


def baseline_training(spark: SparkSession, base: str) -> DataFrame:
    rows = risk_job.labelled_rows(risk_job.feature_rows(spark, base), _inputs(spark, base).labels)
    return models.train_baseline(rows, scratch_path(spark, "baseline-model"), "rf", LABEL_SPLIT_SEED)


def grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Settings of both tree algorithms with their areas under the ROC curve; the best is saved."""
    rows = _training_lines(spark, base, "grid-train").rows
    return model_selection.grid_search(rows, scratch_path(spark, "grid-model"), LABEL_SPLIT_SEED)


def risk_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The overdue model trained on earlier loans, judged on later ones in ten risk bands."""
    rows = _training_lines(spark, base, "backtest-train").rows
    return model_selection.backtest(rows, scratch_path(spark, "backtest-model"))


def calibrated_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Overdue probabilities of all applicants without a label, calibrated on labelled loans kept out of training."""
    rows = stored(risk_job.feature_rows(spark, base), scratch_path(spark, "risk-features"))
    return calibration.calibrated_scores(rows, _inputs(spark, base).labels, scratch_path(spark, "calibrated-scores"), LABEL_SPLIT_SEED)


def overdue_model_by_source(spark: SparkSession, base: str) -> DataFrame:
    """How well the overdue model does with each data source alone and with all of them."""
    output = scratch_path(spark, "source-models")
    rows = stored(risk_job.labelled_rows(risk_job.feature_rows(spark, base), _inputs(spark, base).labels), f"{output}/rows")
    return source_value.model_by_source(rows, browse_histogram(spark, base), _browse(spark, base), output, LABEL_SPLIT_SEED)


def feature_overdue_signal(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of every feature and browsing slot on its own."""
    rows = risk_job.labelled_rows(risk_job.feature_rows(spark, base, with_browse=True), _inputs(spark, base).labels)
    return feature_signal.overdue_signal(stored(rows, scratch_path(spark, "signal-features")))


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    train = _training_lines(spark, base, "roundtrip-train")
    return models.roundtrip_scores(spark, train.rows, train.lines_path, scratch_path(spark, "roundtrip-model"))


# Behaviour sequences ----------------------------------------------------------------------


def _browse(spark: SparkSession, base: str) -> DataFrame:
    return _inputs(spark, base).valid("browse_history")


def behavior_sequences(spark: SparkSession, base: str) -> DataFrame:
    return sq.behavior_sequences(_browse(spark, base))


def recent_first_sequences(spark: SparkSession, base: str) -> DataFrame:
    return sq.recent_first_sequences(_browse(spark, base))


def distinct_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return sq.distinct_vocabulary(_browse(spark, base))


def frequency_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return sq.frequency_vocabulary(_browse(spark, base))


def approx_frequency_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return sq.approx_frequency_vocabulary(_browse(spark, base))


def add_unknown_token(spark: SparkSession, base: str) -> DataFrame:
    return sq.add_unknown_token(sq.frequency_vocabulary(_browse(spark, base)))


def indexed_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return sq.model_vocabulary(_browse(spark, base))


def vocabulary_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "vocabulary")
    sequence_text.write_vocabulary(sq.model_vocabulary(_browse(spark, base)), out)
    return sequence_text.read_vocabulary(spark, out)


def encode_tokens(spark: SparkSession, base: str) -> DataFrame:
    browse = _browse(spark, base)
    return sq.encoded_sequences(browse, sq.model_vocabulary(browse))


def filter_min_length(spark: SparkSession, base: str) -> DataFrame:
    return sq.filter_min_length(sq.behavior_sequences(_browse(spark, base)))


def filter_unknown_ratio(spark: SparkSession, base: str) -> DataFrame:
    browse = _browse(spark, base)
    return sq.encoded_sequences(browse, sq.model_vocabulary(browse), sq.MAX_UNKNOWN_SHARE)


def truncate_sequences(spark: SparkSession, base: str) -> DataFrame:
    return sq.sequence_heads(_browse(spark, base)).select("user_id", "tokens")


def pad_sequences(spark: SparkSession, base: str) -> DataFrame:
    browse = _browse(spark, base)
    tails = sq.sequence_heads(browse, sq.PADDED_LENGTH, last=True)
    encoded = sq.encode_tokens(tails, sq.model_vocabulary(browse))
    return encoded.select("user_id", pad_ids("ids", sq.PADDED_LENGTH).alias("ids"))


def sequence_model_inputs(spark: SparkSession, base: str) -> DataFrame:
    browse = _browse(spark, base)
    return sq.model_inputs(sq.sequence_heads(browse), sq.model_vocabulary(browse))


def sequence_heads(spark: SparkSession, base: str) -> DataFrame:
    """Every user's sequence in pieces of 1,000 tokens, with its full length."""
    return sq.sequence_pieces(_browse(spark, base))


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    events = sq.events_of(inp.valid("browse_history"), inp.labels)
    rows = sq.attach_labels(sq.behavior_sequences(events), inp.labels)
    return rows.select("user_id", "label", "tokens")


def sequence_training_export(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    return sequence_job.training_export(inp.valid("browse_history"), inp.labels, scratch_path(spark, "sequence-export"))


def sequence_scoring_export(spark: SparkSession, base: str) -> DataFrame:
    return sequence_job.scoring_export(_browse(spark, base), scratch_path(spark, "sequence-export"))


def sink_sequences(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "sequences")
    sequence_text.write_sequences(attach_labels(spark, base), out, "label")
    return spark.read.text(out).select(F.col("value").alias("line"))


def scan_sequences(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "sequences")
    sequence_text.write_sequences(attach_labels(spark, base), out, "label")
    return sequence_text.read_labelled_sequences(spark, out)


def shuffle_rows(spark: SparkSession, base: str) -> DataFrame:
    labels = _inputs(spark, base).labels
    order = [md5_order_key(LABEL_SPLIT_SEED, "user_id"), F.col("user_id"), F.col("label")]
    return global_positions(labels, order).select("user_id", "label", "position")


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    return first_share_split(shuffle_rows(spark, base)).select("user_id", "label", "split")


def token_embeddings(spark: SparkSession, base: str) -> DataFrame:
    return sequence_job.token_embeddings(_browse(spark, base), seed=7)


def sequence_classifier_training(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    return sequence_job.train_sequence_classifier(
        inp.valid("browse_history"), inp.labels, scratch_path(spark, "sequence-model")
    )


def sequence_batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    inp = _inputs(spark, base)
    model_path = scratch_path(spark, "sequence-model")
    sequence_job.train_sequence_classifier(inp.valid("browse_history"), inp.labels, model_path)
    return sequence_job.score_sequences(
        spark, inp.valid("browse_history"), model_path, scratch_path(spark, "sequence-scores")
    )


# Product images ---------------------------------------------------------------------------


def scan_listing_json(spark: SparkSession, base: str) -> DataFrame:
    return listings.scan_listing_json(_table(spark, base, "listing_lines"))


def dedupe_listing_labels(spark: SparkSession, base: str) -> DataFrame:
    return im.dedupe_listing_labels(scan_listing_json(spark, base))


def log_bin_labels(spark: SparkSession, base: str) -> DataFrame:
    return im.log_bin_labels(dedupe_listing_labels(spark, base))


def scan_images(spark: SparkSession, base: str) -> DataFrame:
    return img_src.scan_images(_table(spark, base, "image_files"))


def scan_image_folders(spark: SparkSession, base: str) -> DataFrame:
    """Photos of nested folders at 32 by 32, with their own size."""
    return image_job.scan_image_folders(_table(spark, base, "photo_files"), scratch_path(spark, "photos"))


def resize_images(spark: SparkSession, base: str) -> DataFrame:
    return im.resize_images(scan_images(spark, base))


def join_image_labels(spark: SparkSession, base: str) -> DataFrame:
    return image_job.labelled_images(_table(spark, base, "listing_lines"), _table(spark, base, "image_files"))


def images_to_recrawl(spark: SparkSession, base: str) -> DataFrame:
    """Listed images whose file is missing or unreadable, with their sales."""
    return image_job.images_to_recrawl(_table(spark, base, "listing_lines"), _table(spark, base, "image_files"))


def one_hot_labels(spark: SparkSession, base: str) -> DataFrame:
    from riskweave.functions.arrays import one_hot

    rows = join_image_labels(spark, base)
    return rows.select("path", "sales_class", one_hot("sales_class", im.N_CLASSES).alias("one_hot"))


def image_dataset(spark: SparkSession, base: str) -> DataFrame:
    return image_job.image_dataset(
        spark, _table(spark, base, "listing_lines"), _table(spark, base, "image_files"), scratch_path(spark, "images")
    )


def mean_image_normalize(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = image_job.normalized_images(image_dataset(spark, base), scratch_path(spark, "mean-image"))
    return rows.select("path", "split", "values")


def image_model_inputs(spark: SparkSession, base: str) -> DataFrame:
    return image_job.model_inputs(image_dataset(spark, base), scratch_path(spark, "mean-image"))


def augment_images(spark: SparkSession, base: str) -> DataFrame:
    train = image_dataset(spark, base).where(F.col("split") == "train")
    return im.augment_images(train, seed=8)


def image_classifier_training(spark: SparkSession, base: str) -> DataFrame:
    preds, _ = image_job.train_image_classifier(image_dataset(spark, base), scratch_path(spark, "image-model"))
    return preds


def image_patch_classifier_training(spark: SparkSession, base: str) -> DataFrame:
    """Test predictions of the sales class from learned patches instead of single pixels."""
    return patch_classifier.train_patch_classifier(image_dataset(spark, base), scratch_path(spark, "patch-model"))


def image_batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    model_path = scratch_path(spark, "image-model")
    image_job.train_image_classifier(image_dataset(spark, base), model_path)
    return image_job.score_images(
        spark, _table(spark, base, "image_files"), model_path, scratch_path(spark, "image-scores")
    )


def top_class_of(probabilities: DataFrame) -> DataFrame:
    pred, conf = top_class("probabilities")
    return probabilities.select("user_id", "probabilities", pred.alias("prediction"), conf.alias("confidence"))


def write_and_read_scores(spark: SparkSession, scored: DataFrame) -> DataFrame:
    out = scratch_path(spark, "scores")
    scores.write_scores(scored, out)
    return scores.read_scores(spark, out)
