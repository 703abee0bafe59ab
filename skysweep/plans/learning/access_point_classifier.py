"""Identify access points from traffic features, for devices without a readable device record.

Access points beacon steadily on one frequency and appear in every flight, while clients hop between
channels and appear intermittently. A random forest is trained on the devices whose type is known.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, crc32, expr, isnull, when

from skysweep.model.devices import ACCESS_POINT_TYPE, device_records
from skysweep.model.packets import filter_known_senders, valid_packets
from skysweep.sinks.tables import archive_existing_output
from skysweep.sources.tables import read_tables
from skysweep.workspace import materialize, new_scratch_path

# Feature name -> SQL aggregate over a transmitter's captures.
_FEATURES = {
    "captures": "count(*)",
    "packets_per_capture": "avg(packets)",
    "packets_per_second": "sum(packets) / sum(seconds)",
    "seconds_in_range": "avg(seconds)",
    "frequencies_per_capture": "avg(frequencies)",
    "main_frequency_share": "sum(on_main_frequency) / sum(packets)",
    "mean_peak": "coalesce(avg(peak), -100)",
}


def access_point_classifier(
    packets: DataFrame, devices: DataFrame, out_dir: str
) -> DataFrame:
    """Fit on the ``train`` split, save the ``model``, and score every transmitter."""
    labels = (
        device_records(devices, "device_type")
        .groupBy(col("devmac").alias("sourcemac"))
        .agg(bool_or(col("device_type") == ACCESS_POINT_TYPE).alias("is_ap"))
    )
    split = (
        when(isnull("is_ap"), "unlabelled")
        .when(crc32("sourcemac") % 5 == 0, "test")
        .otherwise("train")
    )
    transmitters = build_traffic_features(packets).join(labels, "sourcemac", "left")
    transmitters = materialize(transmitters.withColumn("split", split))
    model = fit(transmitters.where("split = 'train'"))
    archive_existing_output(packets.sparkSession, out_dir, "model")
    model.save(f"{out_dir}/model")
    return model.transform(transmitters).select("sourcemac", "is_ap", "split", "score")


def score_transmitters(packets: DataFrame, out_dir: str) -> DataFrame:
    """Score the transmitters in new captures with the model saved in ``out_dir``."""
    model = PipelineModel.load(f"{out_dir}/model")
    return model.transform(build_traffic_features(packets)).select("sourcemac", "score")


def build_traffic_features(packets: DataFrame) -> DataFrame:
    return (
        filter_known_senders(valid_packets(packets))
        .groupBy("sourcemac", "capture_id", "frequency")
        .agg(
            count("*").alias("packets"),
            F.min("ts_sec").alias("first_ts"),
            F.max("ts_sec").alias("last_ts"),
            expr("max(if(signal < 0, signal, NULL))").alias("peak"),
        )
        .groupBy("sourcemac", "capture_id")
        .agg(
            F.sum("packets").alias("packets"),
            F.max("packets").alias("on_main_frequency"),
            count("*").alias("frequencies"),
            expr("double(max(last_ts)) - min(first_ts) + 1").alias("seconds"),
            F.max("peak").alias("peak"),
        )
        .groupBy("sourcemac")
        .agg(*(expr(agg_expr).alias(name) for name, agg_expr in _FEATURES.items()))
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Train a model whose ``score`` estimates the probability that a transmitter is an access point.

    Regression trees on a binary label choose the same splits as classification trees, and also work
    when the training set has only one class. An empty training set gives a constant score of 0.5.
    """
    if train_df.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
        )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        # Use feature subsampling only, since bootstrap samples would depend on the partitioning.
        RandomForestRegressor(
            predictionCol="score", numTrees=30, bootstrap=False, seed=1
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("is_ap").cast("double"))
    )


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    packets, devices = read_tables(spark, data_dir, "packets", "devices")
    return access_point_classifier(
        packets, devices, out_dir or new_scratch_path(spark, "classifier")
    )
