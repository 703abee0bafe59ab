"""Fit a log-distance path loss model for each site, using access points with known locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, log10, regr_intercept, regr_slope

from skysweep.model.packets import samples, with_channel
from skysweep.model.sites import with_registered_location, with_site
from skysweep.sources.tables import read_tables

_NEAREST_M, _FARTHEST_M = 1, 1000


def path_loss_model(
    packets: DataFrame,
    captures: DataFrame,
    access_points: DataFrame,
    min_samples: int = 30,
    min_span_m: float = 10,
) -> DataFrame:
    """Fit ``signal = power_1m - 10 * exponent * log10(distance)`` by least squares per site and band."""
    site_samples = with_site(
        with_channel(samples(packets)).where("band IS NOT NULL"), captures
    )
    residual_sum_squares = (
        "regr_syy(signal, loss) - regr_slope(signal, loss) * regr_sxy(signal, loss)"
    )
    return (
        with_registered_location(site_samples, access_points)
        .withColumn(
            "distance_m", expr("sqrt(pow(ground_m, 2) + pow(alt - entry.height_m, 2))")
        )
        .where(col("distance_m").between(_NEAREST_M, _FARTHEST_M))
        .withColumn("loss", log10("distance_m") * -10)
        .groupBy("site_id", "band")
        .agg(
            count("*").alias("samples"),
            regr_intercept("signal", "loss").alias("power_1m"),
            regr_slope("signal", "loss").alias("exponent"),
            expr(f"sqrt(greatest({residual_sum_squares}, 0) / count(*))").alias("rmse"),
            expr("max(distance_m) - min(distance_m)").alias("span_m"),
        )
        .where(f"samples >= {min_samples} AND span_m >= {min_span_m}")
        .drop("span_m")
    )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    return path_loss_model(
        *read_tables(spark, data_dir, "packets", "captures", "access_points")
    )
