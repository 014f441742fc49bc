"""kindred: clustering of feature vectors and cluster-based rating prediction on Spark.

Two workloads, both DataFrame in and DataFrame out:

* tracks: validate and standardize audio feature vectors, build an exact Ward merge
  tree of a subset, cut it, score the clusters, extend them to every track with an
  outlier gate, and profile clusters by genre;
* movies: clean rating events, cluster movies by the ratings they received, predict
  ratings from similar movies of the same cluster, and evaluate on a seeded holdout.
"""

import sys

from pyspark import cloudpickle

# functions that run in tasks are sent with their code, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
