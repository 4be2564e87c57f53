"""Find clusters of nearly parallel vectors that can be linked without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a common axis all match each other.
Finding such a cone takes linear time and avoids a quadratic number of comparisons within the cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.scratch import Materializer

_ROUNDING_MARGIN = 1e-9


def cone_members(
    vectors_df: DataFrame,
    probes_df: DataFrame,
    min_cosine: float,
    materialize: Materializer,
) -> DataFrame:
    """Return each ``node`` that probes a hot bucket and lies in a cone, with the cone's smallest node id as ``cone``.

    ``vectors_df`` has ``node`` and ``embedding``. ``probes_df`` has ``node``, ``scope``, ``bucket`` and ``n_residents``.
    """
    # A cluster spans many buckets. Assign each node to the largest bucket probed by any node it shares a bucket with.
    largest_bucket = F.max(F.struct("n_residents", "scope", "bucket")).alias("crowd")
    labelled_probes_df = probes_df.join(
        probes_df.groupBy("node").agg(largest_bucket), "node"
    )
    bucket_labels_df = labelled_probes_df.groupBy("scope", "bucket").agg(
        F.max("crowd").alias("crowd")
    )
    assignments_df = (
        probes_df.join(bucket_labels_df, ["scope", "bucket"])
        .groupBy("node")
        .agg(F.max("crowd").alias("crowd"))
    )
    members_df = materialize(
        assignments_df.join(vectors_df, "node").select(
            "node", "crowd", _l2_normalise(F.col("embedding")).alias("direction")
        )
    )

    dimension_sums_df = (
        members_df.select("crowd", F.posexplode("direction"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vector_sums_df = dimension_sums_df.groupBy("crowd").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums")
    )
    cosine = F.aggregate(
        F.zip_with("direction", "axis", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    in_cone_df = materialize(
        members_df.join(
            vector_sums_df.select("crowd", _l2_normalise(F.col("sums")).alias("axis")),
            "crowd",
        )
        .filter(cosine >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN)
        .select("node", "crowd")
    )
    return materialize(
        in_cone_df.join(
            in_cone_df.groupBy("crowd").agg(F.min("node").alias("cone")), "crowd"
        ).drop("crowd")
    )


def _l2_normalise(vector: Column) -> Column:
    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.zip_with(
        vector,
        F.array_repeat(norm, F.size(vector)),
        lambda x, divisor: F.try_divide(x, divisor),
    )
