"""Customer value segments: RFM quintile scores and k-means clusters.

RFM cuts buying customers into five equal groups per measure, using ranks from
range-partitioned numbering instead of a window over all customers. The clusters
start from Spark ML's k-means (k-means|| initialisation) and then run Lloyd steps
as plain DataFrame aggregates until no customer changes cluster, so the result is
an exact fixed point: every centroid is the mean of its members and every
customer sits with its nearest centroid (ties go to the lower cluster number).
Centroids are k small rows, so they are collected and fed back as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.ranking import attach_totals, tiles
from shipshape.operators.star import Star
from shipshape.plans import views
from shipshape.session import checkpoint

QUINTILES = 5


def rfm_scores(star: Star) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) per buying customer."""
    buyers = views.customer_analysis(star).where(F.col("last_order_day").isNotNull())
    ref = buyers.agg(F.max("last_order_day").alias("_ref"))
    base = attach_totals(buyers, ref).select(
        "customer_id",
        F.datediff("_ref", "last_order_day").cast("int").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(28,2)")).alias("monetary"),
    )
    base = checkpoint(base)
    r = tiles(base.select("customer_id", "recency_days"),
              [F.asc("recency_days"), F.asc("customer_id")], QUINTILES, "_t").select(
        "customer_id", (F.lit(QUINTILES + 1) - F.col("_t")).cast("int").alias("r_score"))
    f = tiles(base.select("customer_id", "frequency"),
              [F.desc("frequency"), F.asc("customer_id")], QUINTILES, "_t").select(
        "customer_id", (F.lit(QUINTILES + 1) - F.col("_t")).cast("int").alias("f_score"))
    m = tiles(base.select("customer_id", "monetary"),
              [F.desc("monetary"), F.asc("customer_id")], QUINTILES, "_t").select(
        "customer_id", (F.lit(QUINTILES + 1) - F.col("_t")).cast("int").alias("m_score"))
    out = base.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
    return out.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm"),
    )


FEATURES = ["recency_days", "frequency", "monetary", "late_share"]


def cluster_features(star: Star) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Standardised features per RFM customer, and each feature's (mean, population std)."""
    rfm = rfm_scores(star).select("customer_id", "recency_days", "frequency", "monetary")
    late = views.customer_analysis(star).select(
        "customer_id",
        (F.col("late_deliveries") / F.col("total_orders")).cast("double").alias("late_share"))
    raw = rfm.join(late, "customer_id").select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    raw = checkpoint(raw)
    stats_row = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    stats = [(stats_row[f"m_{c}"] or 0.0, stats_row[f"s_{c}"] or 0.0) for c in FEATURES]
    cols = []
    for c, (mean, std) in zip(FEATURES, stats):
        z = (F.col(c) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        cols.append(z.alias(c))
    return checkpoint(raw.select("customer_id", *cols)), stats


def _nearest(centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid by Euclidean distance; ties go to the lower index."""
    dists = [sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, cen)), F.lit(0.0))
             for cen in centroids]
    best, best_d = F.lit(0), dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def _means(points: DataFrame, assign: Column, k: int, old: list[list[float]]) -> list[list[float]]:
    rows = points.groupBy(assign.alias("_c")).agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
    found = {r["_c"]: [r[c] for c in FEATURES] for r in rows}
    return [found.get(j, old[j]) for j in range(k)]


def _fill_empty(points: DataFrame, centroids: list[list[float]]) -> list[list[float]] | None:
    """Re-seed empty clusters with the points farthest from the origin, or None if none is empty."""
    assign = _nearest(centroids)
    counts = {r["_c"]: r["n"] for r in points.groupBy(assign.alias("_c")).count()
              .withColumnRenamed("count", "n").collect()}
    empty = [j for j in range(len(centroids)) if counts.get(j, 0) == 0]
    if not empty:
        return None
    dist = sum(((F.col(c) - F.lit(0.0)) ** 2 for c in FEATURES), F.lit(0.0))
    far = points.orderBy(F.desc(dist), F.asc("customer_id")).limit(len(empty)).collect()
    out = [list(c) for c in centroids]
    for j, row in zip(empty, far):
        out[j] = [row[c] for c in FEATURES]
    return out


def kmeans_fixed_point(points: DataFrame, k: int = 4, seed: int = 42,
                       max_rounds: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """Cluster ``points`` (customer_id plus FEATURES) to a k-means fixed point.

    Raises when the clusters have not settled after ``max_rounds`` rounds.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=FEATURES, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centroids) < k:
        centroids.append(centroids[-1])
    for _ in range(max_rounds):
        refill = _fill_empty(points, centroids)
        if refill is not None:
            centroids = refill
        updated = _means(points, _nearest(centroids), k, centroids)
        moved = points.where(_nearest(centroids) != _nearest(updated)).limit(1).count()
        centroids = updated
        if moved == 0 and _fill_empty(points, centroids) is None:
            break
    else:
        raise RuntimeError(f"the clusters did not settle in {max_rounds} rounds")
    return points.select("customer_id", _nearest(centroids).cast("int").alias("cluster")), centroids


def customer_rfm_clusters(star: Star, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """(customer_id, cluster) for RFM customers, and the centroids with feature statistics."""
    points, stats = cluster_features(star)
    assigned, centroids = kmeans_fixed_point(points, k)
    spark = points.sparkSession
    rows = [(j, FEATURES[i], float(centroids[j][i]), float(stats[i][0]), float(stats[i][1]))
            for j in range(k) for i in range(len(FEATURES))]
    cents = spark.createDataFrame(rows, "cluster int, feature string, centroid double, "
                                        "feature_mean double, feature_std double")
    return assigned, cents
