"""widelab: Spark-native operators for wide, labelled measurement matrices.

The library turns a feature x sample matrix landed in long form (one row per
cell) plus a clinical label file into a labelled cohort, profiles it,
prepares it for modelling without train/test leakage, trains and evaluates
multiclass classifiers, ranks marker features and compares embeddings by
clustering.  Every operator takes and returns Spark DataFrames; only
model-sized state (class quotas, per-feature statistics, weights) ever reaches
the Spark driver.

Sub-packages:

* ``functions``  column expressions for ids, names and values
* ``sources``    table readers with declared schemas, sinks and the dataset cache
* ``operators``  cohort, matrix, sampling, profiling, preparation, models,
                 evaluation, markers, embeddings, clustering, network
* ``plans``      end-to-end jobs over a data folder, one per published query
* ``streaming``  Structured Streaming ingestion of deliveries and labels
"""

__version__ = "0.1.0"
