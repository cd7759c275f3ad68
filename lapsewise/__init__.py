"""lapsewise: customer segmentation and churn scoring on Spark.

From a table of sales lines the library builds a purchasing profile per
client, segments clients with two-stage k-means, labels clients who have
been silent for long relative to their own buying rhythm, derives
recent-versus-lifetime trend features and trains one boosted-tree churn
classifier per segment.  Every step is a Spark DataFrame plan or a distributed
fit, so the work is partitioned by Spark rather than held by one process.
"""

__version__ = "0.1.0"
