"""A fitted random forest stored as a DataFrame of nodes.

Deep trees grow with the training set. Spark ML's model holds several objects per node, builds them
all on the driver and copies them into every task, which takes minutes with millions of nodes.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    struct,
    unwrap_udt,
    when,
)

from riskloom.ml.binned_rows import INDICATOR_EDGES, Binning
from riskloom.ml.flat_trees import make_probability_udf
from riskloom.ml.tree_nodes import NO_SLOT
from riskloom.scratch import new_intermediate_path
from riskloom.session import create_small_dataframe


class TableForest(Model, MLReadable, MLWritable):
    """A DataFrame-backed forest model that reads ``features`` and adds ``probability``.

    Accessor names match Spark ML's forest model, so either can be the final pipeline stage.
    """

    def __init__(self, nodes: DataFrame, binning: Binning, trees: int, max_depth: int):
        super().__init__()
        self.nodes = nodes
        self.binning = binning
        self._trees = trees
        self._max_depth = max_depth
        self._scorer: Callable[[Column, Column], Column] | None = None

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return self._trees

    def getMaxDepth(self) -> int:
        """Return the maximum allowed tree depth."""
        return self._max_depth

    @property
    def featureImportances(self) -> DenseVector:
        """Impurity reduction per slot, normalised within each tree and averaged over the trees."""
        splits_df = self.nodes.filter(col("slot") != NO_SLOT)
        gains_df = splits_df.groupBy("tree", "slot").agg(
            expr("sum(gain * (zeros + ones)) AS own")
        )
        normalised_df = gains_df.selectExpr(
            "slot", "own / sum(own) OVER (PARTITION BY tree) AS share"
        )
        totals = np.zeros(self.binning.vector_size)
        for slot, total in normalised_df.groupBy("slot").sum("share").collect():
            totals[slot] = total
        return DenseVector(totals / (totals.sum() or 1))

    @property
    def toDebugString(self) -> str:
        """A text description of all trees."""
        return self.as_spark_model().toDebugString

    def probabilities(self, indices: Column, values: Column) -> Column:
        """Return class probabilities ``zero`` and ``one`` for a vector's indices and values."""
        self._scorer = self._scorer or make_probability_udf(self.nodes, self.binning)
        return self._scorer(indices, values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = unwrap_udt("features")
        indices = coalesce(
            vector["indices"], sequence(lit(0), size(vector["values"]) - 1)
        )
        probs = self.probabilities(indices, vector["values"])
        prob_array = array(probs["zero"], probs["one"])
        return dataset.withColumn("probability", array_to_vector(prob_array))

    def as_spark_model(self) -> RandomForestClassificationModel:
        """Convert to the equivalent Spark ML model, which must fit in driver memory.

        That model has no public constructor, so the trees are saved in its format and loaded back.
        """
        spark = self.nodes.sparkSession

        def build_metadata(model_type: str, **params) -> str:
            return json.dumps(
                {
                    "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                    "timestamp": 0,
                    "sparkVersion": spark.version,
                    "uid": model_type,
                    "paramMap": {"maxDepth": self._max_depth, **params},
                    "defaultParamMap": {},
                    "numFeatures": self.binning.vector_size,
                    "numClasses": 2,
                    "numTrees": self._trees,
                }
            )

        path = new_intermediate_path(spark)
        output_params = {"rawPredictionCol": "", "predictionCol": ""}
        forest_metadata = build_metadata(
            "RandomForest", numTrees=self._trees, impurity="gini", **output_params
        )
        create_small_dataframe(spark, [(forest_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        tree_metadata = [
            (tree_id, build_metadata("DecisionTree"), 1.0)
            for tree_id in range(self._trees)
        ]
        trees_df = create_small_dataframe(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        _to_saved_nodes(self.nodes, self.binning).write.parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)

    def write(self) -> MLWriter:
        """Return a writer so that the forest can be saved with its pipeline."""
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for a saved forest."""
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, forest: TableForest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        forest = self.forest
        metadata = {
            "binning": vars(forest.binning),
            "trees": forest.getNumTrees,
            "max_depth": forest.getMaxDepth(),
        }
        DefaultParamsWriter.saveMetadata(forest, path, self.sparkSession, metadata)
        _to_saved_nodes(forest.nodes, forest.binning).write.parquet(f"{path}/data")


class _ForestReader(MLReader):
    def load(self, path: str) -> TableForest:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        nodes = self.sparkSession.read.parquet(f"{path}/data").selectExpr(
            "bigint(treeID) AS tree",
            "node",
            "nodeData.impurityStats[0] AS zeros",
            "nodeData.impurityStats[1] AS ones",
            "bigint(nodeData.split.featureIndex) AS slot",
            "cut",
            "nodeData.gain",
        )
        binning = Binning(**metadata["binning"])
        return TableForest(nodes, binning, metadata["trees"], metadata["max_depth"])


def _to_saved_nodes(nodes: DataFrame, binning: Binning) -> DataFrame:
    """Convert nodes to Spark ML's saved-model schema, keeping the ``node`` and ``cut`` columns.

    Nodes are numbered breadth-first from 0, so the k-th split of a tree has children 2k - 1 and 2k.
    """
    tree_window = Window.partitionBy("tree").orderBy("node")
    is_split = col("slot") != NO_SLOT
    count = col("zeros") + col("ones")
    right_child = (2 * count_if(is_split).over(tree_window)).cast("int")
    edges = array(
        [lit(slot_edges) for slot_edges in [*binning.edges, INDICATOR_EDGES.tolist()]]
    )
    threshold = edges[expr(f"int(least(slot, {len(binning.edges)}))")][expr("int(cut)")]
    split = struct(
        col("slot").cast("int").alias("featureIndex"),
        when(is_split, array(threshold))
        .otherwise(array())
        .alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node_data = struct(
        (row_number().over(tree_window) - 1).alias("id"),
        expr("double(ones > zeros) AS prediction"),
        (2 * col("zeros") * col("ones") / greatest(count * count, lit(1))).alias(
            "impurity"
        ),
        array("zeros", "ones").alias("impurityStats"),
        count.cast("long").alias("rawCount"),
        "gain",
        when(is_split, right_child - 1).otherwise(-1).alias("leftChild"),
        when(is_split, right_child).otherwise(-1).alias("rightChild"),
        split.alias("split"),
    )
    return nodes.select(
        expr("int(tree) AS treeID"), node_data.alias("nodeData"), "node", "cut"
    )
