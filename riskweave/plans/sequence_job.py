"""Behaviour-sequence jobs: text exports, classifier training, batch scoring, embeddings.

Export writes ``label<TAB>t1,t2,...`` (training) or ``user_id<TAB>t1,t2,...`` (scoring) and a
vocabulary file. The classifier uses the model-ready inputs (length filter, first 1,000
tokens, ids with an unknown sentinel, unknown-share filter, 500 ids left-padded) and learns
from token order through n-grams of ids; it is saved with its vocabulary so scoring applies
exactly the same encoding.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.arrays import binary_log_loss, threshold
from riskweave.plans.models import fit_persisted
from riskweave.operators.ranking import first_share_split, global_positions, md5_order_key
from riskweave.operators.sequences import (
    MAX_TOKENS,
    PAD_ID,
    attach_labels,
    behavior_sequences,
    distinct_vocabulary,
    events_of,
    model_inputs,
    model_vocabulary,
    sequence_heads,
    sequence_pieces,
)
from riskweave.session import stored
from riskweave.sources.scores import write_scores
from riskweave.sources.sequence_text import read_vocabulary, write_sequences, write_vocabulary

SPLIT_SEED = 7
# Terms that share a slot are counted together; none is left out.
TERM_SLOTS = 1 << 16
REGULARISATIONS = [0.01, 0.1, 1.0, 10.0, 100.0]


def training_export(browse: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Writes ``output/vocabulary`` and ``output/train``; returns the labelled sequences.

    ``output/rows`` holds them as a table.
    """
    sequences = behavior_sequences(events_of(browse, labels))
    rows = stored(attach_labels(sequences, labels).select("user_id", "label", "tokens"), f"{output}/rows")
    write_vocabulary(distinct_vocabulary(browse), f"{output}/vocabulary", order="token")
    write_sequences(rows, f"{output}/train", "label")
    return rows


def scoring_export(browse: DataFrame, output: str) -> DataFrame:
    """Writes ``output/score`` lines headed by the user id; returns the sequences, also in ``output/rows``."""
    rows = stored(behavior_sequences(browse), f"{output}/rows")
    write_sequences(rows, f"{output}/score", "user_id")
    return rows


def ordered_split(rows: DataFrame, seed: int = SPLIT_SEED, tie: list[str] | None = None) -> DataFrame:
    """Adds ``position`` by MD5 of '<seed>:<user_id>' then ``tie`` columns, and ``split``."""
    order = [md5_order_key(seed, "user_id")] + [F.col(c) for c in (tie or ["user_id"])]
    return first_share_split(global_positions(rows, order))


def term_counts(n: int = 3) -> PipelineModel:
    """Order-aware ``features`` of a sequence: its unigrams to n-grams of ids, hashed and counted."""
    as_text = SQLTransformer(
        statement="SELECT *, transform(filter(ids, x -> x != %d), x -> cast(x as string)) AS _words FROM __THIS__" % PAD_ID
    )
    grams = [NGram(n=k, inputCol="_words", outputCol=f"_g{k}") for k in range(2, n + 1)]
    concat = SQLTransformer(
        statement="SELECT *, concat(_words, %s) AS _terms FROM __THIS__" % ", ".join(f"_g{k}" for k in range(2, n + 1))
    )
    counts = HashingTF(inputCol="_terms", outputCol="features", numFeatures=TERM_SLOTS)
    return PipelineModel([as_text, *grams, concat, counts])


def sequence_classifier(seed: int = SPLIT_SEED) -> TrainValidationSplit:
    """Logistic regression on the :func:`term_counts`.

    The regularisation is the one with the least log loss on a quarter of the rows it is fitted on.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    return TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, REGULARISATIONS).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        trainRatio=0.75,
        seed=seed,
        parallelism=1,  # threads of one fit would share, and overwrite, the job properties of the session
    )


def score_column(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array("probability")[1])


def train_sequence_classifier(browse: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Fits on the train split and returns (split, rows, accuracy, log_loss).

    Saves the fitted pipeline at ``model_path/model`` and the vocabulary at
    ``model_path/vocabulary`` (one token per line, line number = id).
    """
    spark = browse.sparkSession
    vocab = model_vocabulary(browse)
    write_vocabulary(vocab, f"{model_path}/vocabulary")
    vocab = read_vocabulary(spark, f"{model_path}/vocabulary")
    inputs = model_inputs(sequence_heads(events_of(browse, labels)), vocab)
    rows = ordered_split(inputs.join(labels, "user_id", "inner"), tie=["label"])
    train = rows.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    terms = term_counts()
    # Counted once, not anew for every regularisation that is tried.
    fitted = fit_persisted(sequence_classifier(), terms.transform(train).select("label", "features"))
    model = PipelineModel([*terms.stages, fitted.bestModel])
    model.save(f"{model_path}/model")
    scored = score_column(model.transform(rows.withColumn("label", F.col("label").cast("double"))))
    return evaluate_by_split(scored)


def evaluate_by_split(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows, accuracy at 0.5 (strictly above) and clipped log loss per split."""
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((threshold(score) == F.col(label).cast("int")).cast("double")).alias("accuracy"),
        F.avg(binary_log_loss(label, score)).alias("log_loss"),
    )


def score_sequences(spark: SparkSession, browse: DataFrame, model_path: str, output: str | None = None) -> DataFrame:
    """(user_id, score, prediction) for every model-ready sequence, with the saved model.

    With ``output``, its folder ``rows`` holds them as a table and ``lines`` as text.
    """
    vocab = read_vocabulary(spark, f"{model_path}/vocabulary")
    model = PipelineModel.load(f"{model_path}/model")
    inputs = model_inputs(sequence_heads(browse), vocab)
    scored = score_column(model.transform(inputs)).select(
        "user_id", "score", threshold("score").alias("prediction")
    )
    if output:
        scored = stored(scored, f"{output}/rows")
        write_scores(scored, f"{output}/lines")
    return scored


def token_embeddings(browse: DataFrame, seed: int = 7, partitions: int | None = None) -> DataFrame:
    """100-dimension token vectors from the sequences (window 5, min count 5).

    Training cuts its sentences every 1,000 tokens, so they come as pieces of that length.
    """
    sentences = sequence_pieces(browse, MAX_TOKENS).select("tokens")
    n_parts = partitions or max(1, sentences.sparkSession.sparkContext.defaultParallelism)
    # Training runs on n_parts partitions in parallel; their updates are averaged per round.
    w2v = Word2Vec(
        vectorSize=100, windowSize=5, minCount=5, maxSentenceLength=MAX_TOKENS, seed=seed,
        inputCol="tokens", outputCol="_v", numPartitions=n_parts,
    )
    model = fit_persisted(w2v, sentences.repartition(n_parts))
    return model.getVectors().select(
        F.col("word").alias("token"), vector_to_array("vector", "float32").alias("vector")
    )
