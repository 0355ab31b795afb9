"""A multiclass linear SVM built from one binary LinearSVC per class pair.

MLlib's LinearSVC is binary only, and one-vs-rest trains each class against
a mixture of the others. One-vs-one fits k(k-1)/2 classifiers, each on the
training rows of its two classes, and lets them vote; the class with the
most votes wins, ties going to the lowest class index. Each pair is a
distributed MLlib fit; scoring is column arithmetic on the feature array,
so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import itertools
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasWeightCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OneVsOneSVC(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasWeightCol):
    """Fits one LinearSVC per label pair with L2 strength 1 / (C * rows of the pair).

    With a weight column, a row counts as that many equal ones.
    """

    # Rows per partition of a pair's training subset, which is dealt out once
    # and then kept for all iterations.
    rows_per_partition = 200_000

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=100, C=1.0,
                 parallelism=4, weightCol=None):
        super().__init__()
        self._setDefault(maxIter=100)
        kwargs = dict(self._input_kwargs)
        self.C = kwargs.pop("C", 1.0)
        self.parallelism = kwargs.pop("parallelism", 4)
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "OneVsOneSVCModel":
        label = self.getLabelCol()
        weight = F.col(self.getWeightCol()) if self.isDefined(self.weightCol) else F.lit(1.0)
        sizes = dataset.groupBy(label).agg(F.count(F.lit(1)), F.sum(weight)).collect()
        counts, weights = {int(r[0]): r[1] for r in sizes}, {int(r[0]): r[2] for r in sizes}
        classes = sorted(counts)

        def fit_pair(pair: tuple[int, int]):
            a, b = pair
            rows = counts[a] + counts[b]
            subset = dataset.where(F.col(label).isin(float(a), float(b))).withColumn(
                "_y", (F.col(label) == F.lit(float(b))).cast("double")
            ).repartition(-(-rows // self.rows_per_partition))
            svc = LinearSVC(
                featuresCol=self.getFeaturesCol(), labelCol="_y", maxIter=self.getMaxIter(),
                regParam=1.0 / (self.C * (weights[a] + weights[b])), standardization=False,
            )
            if self.isDefined(self.weightCol):
                svc.setWeightCol(self.getWeightCol())
            return pair, svc.fit(subset)

        # Pair fits are independent Spark jobs; running several at once keeps
        # the cluster busy while small pairs iterate, as OneVsRest does.
        all_pairs = list(itertools.combinations(classes, 2))
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallelism, len(all_pairs) or 1))) as pool:
            pairs = dict(pool.map(fit_pair, all_pairs))
        model = OneVsOneSVCModel(pairs, len(classes) and max(classes) + 1)
        model.setFeaturesCol(self.getFeaturesCol()).setPredictionCol(self.getPredictionCol())
        return model


class OneVsOneSVCModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """The pair classifiers and their vote, saved and loaded as one model."""

    def __init__(self, pairs: dict | None = None, num_classes: int = 0):
        super().__init__()
        self.pairs = pairs or {}
        self.num_classes = num_classes

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = vector_to_array(F.col(self.getFeaturesCol()))
        votes = [F.lit(0) for _ in range(self.num_classes)]
        for (a, b), m in sorted(self.pairs.items()):
            margin = F.lit(float(m.intercept))
            for i, w in enumerate(m.coefficients.toArray()):
                if w != 0.0:
                    margin = margin + x[i] * F.lit(float(w))
            to_b = (margin > F.lit(0.0)).cast("int")
            votes[b] = votes[b] + to_b
            votes[a] = votes[a] + (F.lit(1) - to_b)
        arr = F.array(*votes)
        best = (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("double")
        return dataset.withColumn(self.getPredictionCol(), best)

    def write(self) -> MLWriter:
        return _OneVsOneWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _OneVsOneReader(cls)


class _OneVsOneWriter(MLWriter):
    def __init__(self, instance: OneVsOneSVCModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        pairs = sorted(self.instance.pairs)
        extra = {"numClasses": self.instance.num_classes, "pairs": json.dumps(pairs)}
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, extraMetadata=extra)
        for a, b in pairs:
            self.instance.pairs[(a, b)].write().overwrite().save(f"{path}/pair_{a}_{b}")


class _OneVsOneReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> OneVsOneSVCModel:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        pairs = {tuple(p): LinearSVCModel.load(f"{path}/pair_{p[0]}_{p[1]}") for p in json.loads(meta["pairs"])}
        model = OneVsOneSVCModel(pairs, int(meta["numClasses"]))
        DefaultParamsReader.getAndSetParams(model, meta)
        return model
