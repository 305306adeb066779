"""Feature importance for a saved model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, try_divide

from lotwise.model.boosting import GRADIENT_SCALE
from lotwise.model.price_model import TREES_FOLDER
from lotwise.runtime.literals import create_literal_df
from lotwise.sources.bundle import Bundle, require_part


def input_importance(model: Bundle) -> DataFrame:
    """Return each feature's ``n_splits``, mean ``gain`` and ``cover``, and normalized gain.

    ``gain`` is a split's reduction in squared training loss, and ``cover`` is the number of
    training rows that reach it. Both come from the node table saved by Spark ML. Its statistics
    describe each tree's subsample, so both are rescaled to the full training set. A tree with
    learning rate r achieves r * (2 - r) of a full step's loss reduction; the first tree has rate 1.
    """
    folder, metadata = model.current()
    nodes = model.spark.read.parquet(
        f"{require_part(model.spark, folder, TREES_FOLDER)}/data"
    )
    learning_rate = metadata["settings"]["rate"]
    subsampling_rate = metadata["settings"]["row_share"]
    gain_scale_sql = (
        f"if(treeID = 0, 1, {learning_rate * (2 - learning_rate) / GRADIENT_SCALE**2}D)"
    )
    splits = nodes.where("nodeData.leftChild >= 0").selectExpr(
        "nodeData.split.featureIndex AS position",
        f"nodeData.rawCount / {subsampling_rate}D AS rows",
        f"nodeData.gain * nodeData.rawCount / {subsampling_rate}D * {gain_scale_sql} AS saving",
    )
    split_stats = splits.groupBy("position").agg(
        count("*").alias("n_splits"),
        avg("saving").alias("gain"),
        avg("rows").alias("cover"),
    )
    indexed_names = enumerate(metadata["inputs"])
    features = create_literal_df(
        model.spark, indexed_names, "position int, feature string"
    )
    normalized_gain = try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    return (
        features.join(split_stats, "position", "left")
        .select(
            "feature", "n_splits", "gain", "cover", normalized_gain.alias("importance")
        )
        .fillna(0)
        .orderBy(desc("importance"), "feature")
    )
