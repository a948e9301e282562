"""keelson: a Spark-native tabular feature, model and evaluation library.

It takes a labelled passenger table from raw rows to evaluated survival
predictions: profiling, imputation, categorical and target encodings,
binning, scaling, feature selection, dimensionality reduction, rule and
tree classifiers, cross-validation and ROC analysis.  Every operation is a
DataFrame function or a ``pyspark.ml`` stage, so Catalyst plans it and the
cluster runs it; only bounded fitted state ever reaches the driver.
"""

__version__ = "0.1.0"
