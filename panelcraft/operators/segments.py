"""Industry segmentation: features, growth regimes, scaling, k-means, silhouette, forest.

Points are industry lines, so the number of points grows with the number of series. Feature
statistics are one-row aggregates applied as literals; k-means and the random forest are
MLlib estimators (distributed); the silhouette is computed block by block so no task ever
holds more than two blocks of points.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelcraft.functions import sign_case
from panelcraft.operators.positions import positions

FEATURES = ["avg_price_growth", "avg_quantity_growth", "vol_price_growth", "vol_quantity_growth", "avg_qp_ratio"]
Z_FEATURES = ["z_" + f for f in FEATURES]
KEY = ["line_id", "industry_name"]
# More steps than k-means needs to stand still.
MANY_STEPS = 2**31 - 1


def industry_features(panel: DataFrame) -> DataFrame:
    """Per line: mean and sample volatility of price and quantity growth, mean ratio; NULL -> 0."""
    rows = panel.where(F.col("price_growth").isNotNull() & F.col("quantity_growth").isNotNull())
    g = rows.groupBy(*KEY).agg(
        F.avg("price_growth").alias("avg_price_growth"),
        F.avg("quantity_growth").alias("avg_quantity_growth"),
        F.stddev_samp("price_growth").alias("vol_price_growth"),
        F.stddev_samp("quantity_growth").alias("vol_quantity_growth"),
        F.avg("qp_ratio").alias("avg_qp_ratio"),
    )
    g = g.select(*KEY, *[F.coalesce(F.nanvl(F.col(c), F.lit(None)), F.lit(0.0)).alias(c) for c in FEATURES])
    return g.withColumn("qp_sign_case", sign_case("avg_quantity_growth", "avg_price_growth"))


def join_lines(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Join two tables with rows per line.

    Both grow with the lines, yet their compressed files look small enough to be collected and
    broadcast; the hint has them shuffled instead, so that nothing of that size passes the driver.
    """
    return left.join(right.hint("merge"), on)


def regime_expr(p_min: float = 0.005, q_min: float = 0.005) -> F.Column:
    p, q = F.col("avg_price_growth"), F.col("avg_quantity_growth")
    return (
        F.when((p > p_min) & (q < 0), "price_led")
        .when((q > q_min) & (p < p_min), "quantity_led")
        .otherwise("balanced")
    )


def growth_regime(features: DataFrame, p_min: float = 0.005, q_min: float = 0.005) -> DataFrame:
    return features.select(*KEY, "avg_price_growth", "avg_quantity_growth",
                           regime_expr(p_min, q_min).alias("growth_regime"))


def standardize_features(features: DataFrame) -> DataFrame:
    """z = (x - mean) / population sd per feature; a constant feature gives 0.0."""
    stats = features.agg(*[x for c in FEATURES for x in (F.avg(c), F.stddev_pop(c))]).first()
    cols = []
    for i, c in enumerate(FEATURES):
        mean, sd = stats[2 * i], stats[2 * i + 1]
        if mean is None or sd is None or sd == 0 or math.isnan(sd):
            cols.append(F.lit(0.0).alias("z_" + c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias("z_" + c))
    return features.select(*KEY, *cols)


def cluster_count(n: int) -> int:
    """k = min(4, max(2, n div 15)) for n >= 4, else max(1, n)."""
    return min(4, max(2, n // 15)) if n >= 4 else max(1, n)


def cluster_industries(scaled: DataFrame, seed: int = 42, restarts: int = 10,
                       points_per_partition: int = 50_000) -> DataFrame:
    """K-means on the standardized features: best of ``restarts`` seeded MLlib fits.

    The restarts are independent fits, so they are submitted concurrently and Spark runs their
    jobs side by side. The points are spread over
    one partition per ``points_per_partition`` so a small panel is not split into many tiny
    tasks per iteration while a large one still uses the whole cluster. The lowest training
    cost wins, ties to the earlier seed. A fit goes on until its centres stand still. Cluster ids are
    renumbered 0..k-1 in order of each cluster's smallest line_id.
    """
    n = scaled.count()
    k = cluster_count(n)
    if n < 2 or k < 2:
        return scaled.select(*KEY, F.lit(0).alias("cluster_id"))
    parts = max(1, math.ceil(n / points_per_partition))
    vec = (
        VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(scaled)
        .select(*KEY, "features").repartition(parts).persist()
    )
    vec.count()

    # MLlib keeps bare vectors for its steps only if its input is not cached itself; reading rows from
    # a cached table in every step takes twice the time.
    points = vec.select("features")

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=MANY_STEPS, tol=1e-9, featuresCol="features",
                       predictionCol="raw_cluster").fit(points)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=min(restarts, 8)) as pool:
        fits = list(pool.map(fit, range(restarts)))
    best = min(fits, key=lambda x: (x[0], x[1]))[2]
    assigned = best.transform(vec).select(*KEY, "raw_cluster")
    out = renumber_clusters(assigned, "raw_cluster").persist()
    out.count()
    vec.unpersist()
    return out


def renumber_clusters(assigned: DataFrame, raw_col: str) -> DataFrame:
    """Cluster ids 0..k-1 ordered by each cluster's smallest line_id."""
    first = assigned.groupBy(raw_col).agg(F.min("line_id").alias("first_line"))
    order = first.withColumn("cluster_id", (F.row_number().over(Window.orderBy("first_line")) - 1).cast("int"))
    return assigned.join(F.broadcast(order.select(raw_col, "cluster_id")), raw_col).select(*KEY, "cluster_id")


_SIL_SCHEMA = StructType([
    StructField("pid", LongType()),
    StructField("tcluster", StringType()),
    StructField("dsum", DoubleType()),
    StructField("cnt", LongType()),
])


def _distance_sums(a: np.ndarray, b: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Per row of ``a`` and cluster (column of ``member``): its summed distances to the rows of ``b``."""
    step = max(1, 1_000_000 // max(1, len(b)))
    out = np.zeros((len(a), member.shape[1]))
    for i in range(0, len(a), step):
        out[i : i + step] = np.sqrt(((a[i : i + step, None] - b[None]) ** 2).sum(axis=2)) @ member
    return out


def _sum_rows(pid: np.ndarray, a: np.ndarray, b: np.ndarray, clusters: np.ndarray) -> pd.DataFrame:
    """:func:`_distance_sums` as one row per point and cluster."""
    names, code = np.unique(clusters, return_inverse=True)
    member = np.eye(len(names))[code]
    return pd.DataFrame({
        "pid": np.repeat(pid, len(names)), "tcluster": np.tile(names, len(pid)),
        "dsum": _distance_sums(a, b, member).ravel(), "cnt": np.tile(member.sum(axis=0).astype(np.int64), len(pid)),
    })


def _block_distances(src: pd.DataFrame, tgt: pd.DataFrame) -> pd.DataFrame:
    """Distance sums of one block of source points to one block of target points."""
    if src.empty or tgt.empty:
        return pd.DataFrame(columns=_SIL_SCHEMA.names)
    return _sum_rows(src["pid"].to_numpy(), np.stack(src["f"]), np.stack(tgt["tf"]), tgt["tcl"].to_numpy(str))


def _sampled_distances(src: DataFrame, pts: DataFrame, n: int, cap: int) -> DataFrame:
    """Distance sums of a sample of about ``cap`` points, which every task holds, to all points.

    A task returns one row per sampled point and cluster and reads about as many points, so
    what is shuffled grows with the points and not with their square.
    """
    sample = src.select("pid", "f").toPandas()
    shared = pts.sparkSession.sparkContext.broadcast((sample["pid"].to_numpy(), np.array(sample["f"].tolist())))

    def add(frames):
        rows = list(frames)
        if rows and len(shared.value[0]):
            part = pd.concat(rows, ignore_index=True)
            if len(part):
                yield _sum_rows(*shared.value, np.stack(part["f"]), part["cluster"].to_numpy(str))

    parts = max(1, n // max(cap, 10_000))
    return pts.repartition(parts, "pid").sortWithinPartitions("pid").select("cluster", "f").mapInPandas(add, _SIL_SCHEMA)


def silhouette(points: DataFrame, cluster_col: str, feature_cols: list[str],
               sample_cap: int | None = None, seed: int = 42, block_size: int = 4096) -> DataFrame:
    """Mean silhouette (Euclidean) as one row: n_points, n_clusters, silhouette.

    The exact form sums distances block pair by block pair, so a task holds two blocks and no
    pair becomes a row. With ``sample_cap`` and more points than it, only a seeded hash sample
    of about ``sample_cap`` points is scored, against all points.
    """
    spark = points.sparkSession
    pts = points.select(
        F.col("line_id").cast("long").alias("pid"),
        F.col(cluster_col).cast("string").alias("cluster"),
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("f"),
    )
    n = pts.count()
    sizes = {r[0]: r[1] for r in pts.groupBy("cluster").count().collect()}
    k = len(sizes)
    if n == 0 or k <= 1:
        return spark.createDataFrame([(n, k, 0.0)], "n_points bigint, n_clusters int, silhouette double")
    h = F.xxhash64(F.lit(seed), "pid")
    src = pts
    if sample_cap is not None and n > sample_cap:
        frac = sample_cap / n
        src = pts.where((F.pmod(h, F.lit(1_000_000)) / 1_000_000.0) < frac)
        sums = _sampled_distances(src, pts, n, sample_cap)
    else:
        n_blocks = max(1, math.ceil(n / block_size))
        blk, every = F.pmod(h, F.lit(n_blocks)), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        left = pts.withColumn("sb", blk).withColumn("tb", every)
        right = pts.select(F.col("cluster").alias("tcl"), F.col("f").alias("tf"), blk.alias("tb")).withColumn("sb", every)
        sums = left.groupBy("sb", "tb").cogroup(right.groupBy("sb", "tb")).applyInPandas(_block_distances, _SIL_SCHEMA)
    sums = sums.groupBy("pid", "tcluster").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt"))
    own = src.select("pid", F.col("cluster").alias("own"))
    j = join_lines(sums, own, "pid")
    mean_d = F.col("dsum") / F.col("cnt")
    per_point = j.groupBy("pid").agg(
        F.max(F.when(F.col("tcluster") == F.col("own"), F.col("dsum"))).alias("own_sum"),
        F.max(F.when(F.col("tcluster") == F.col("own"), F.col("cnt"))).alias("own_cnt"),
        F.min(F.when(F.col("tcluster") != F.col("own"), mean_d)).alias("b"),
    )
    a = F.col("own_sum") / (F.col("own_cnt") - 1)
    s = F.when(F.col("own_cnt") <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))), F.lit(0.0))
    )
    mean_s = per_point.agg(F.avg(s).alias("silhouette"))
    return mean_s.select(F.lit(n).cast("long").alias("n_points"), F.lit(k).cast("int").alias("n_clusters"),
                         "silhouette")


def legend_label(vol: F.Column, ap: F.Column, aq: F.Column) -> F.Column:
    return (
        F.when(vol > 0.03, "high_volatility")
        .when((ap > aq) & (ap > 0.005), "price_dominant")
        .when((aq > ap) & (aq > 0.005), "quantity_dominant")
        .otherwise("stable_growth")
    )


def cluster_legend(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: size, mean unscaled features and a rule-based label."""
    j = join_lines(features, clusters, KEY)
    g = j.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_industries"),
        *[F.avg(c).alias(c) for c in FEATURES[:4]],
    )
    vol = (F.col("vol_price_growth") + F.col("vol_quantity_growth")) / 2
    return g.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        legend_label(vol, F.col("avg_price_growth"), F.col("avg_quantity_growth")).alias("cluster_label"),
        "n_industries", *FEATURES[:4],
    )


def stratified_split(labelled: DataFrame, label: str = "growth_regime", test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Deterministic 75/25 split, stratified by ``label`` when every class has two rows or more.

    Test counts per class are allocated by largest remainder so they sum to ceil(share * n)
    and each differs from share * class size by less than one. Rows are ranked within their
    class by a seeded hash of the key, so the split ignores row order and partitioning.
    """
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    n = sum(counts.values())
    total = math.ceil(test_share * n)
    stratified = len(counts) >= 2 and all(c >= 2 for c in counts.values())
    h = F.xxhash64(F.lit(seed), "line_id", "industry_name")
    if stratified:
        base = {c: math.floor(test_share * m) for c, m in counts.items()}
        rest = total - sum(base.values())
        order = sorted(counts, key=lambda c: (-(test_share * counts[c] - base[c]), str(c)))
        for c in order[:rest]:
            base[c] += 1
        quota = F.create_map(*[x for c, q in base.items() for x in (F.lit(c), F.lit(q))])
        groups = [label]
        limit = F.element_at(quota, F.col(label))
    else:
        groups = []
        limit = F.lit(total)
    # Rank by the hash without sorting a whole class in one task: the top six bits of the
    # hash are an order-preserving bucket, numbered bucket by bucket.
    keyed = labelled.withColumn("_h", h)
    ranked = positions(keyed, ["_h", "line_id"], groups=groups, bucket=F.shiftright(F.col("_h"), 58),
                       name="_rank")
    is_test = F.col("_rank") <= limit
    return ranked.select(*KEY, label, F.when(is_test, "test").otherwise("train").alias("split"))


def classify_regimes(scaled: DataFrame, split: DataFrame, trees: int = 200, seed: int = 42):
    """Random forest of growth regime on the z features; returns (predictions, importances).

    Without training rows there are no predictions and no importances.
    """
    data = join_lines(scaled, split, KEY)
    vec = VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(data)
    train = vec.where(F.col("split") == "train")
    test = vec.where(F.col("split") == "test")
    if train.isEmpty():
        none = test.where("false").select(*KEY, F.col("growth_regime").alias("actual"), F.col("growth_regime").alias("predicted"))
        return none, scaled.sparkSession.createDataFrame([], "feature string, importance double")
    indexer = StringIndexer(inputCol="growth_regime", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    labels = indexer.labels
    rf = RandomForestClassifier(numTrees=trees, seed=seed, maxDepth=8, featuresCol="features",
                                labelCol="label", predictionCol="pred_idx")
    model = rf.fit(indexer.transform(train))
    lab = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("pred_idx").cast("int") + 1)
    pred = model.transform(test).select(*KEY, F.col("growth_regime").alias("actual"), lab.alias("predicted"))
    imp = model.featureImportances.toArray().tolist()
    spark = scaled.sparkSession
    importances = spark.createDataFrame(
        [(f, float(v)) for f, v in zip(Z_FEATURES, imp)], "feature string, importance double"
    )
    return pred, importances


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    spark = predictions.sparkSession
    cells = predictions.groupBy("actual", "predicted").count().collect()
    classes = sorted({r["actual"] for r in cells} | {r["predicted"] for r in cells})
    total = sum(r["count"] for r in cells)
    rows = []
    for c in classes:
        tp = sum(r["count"] for r in cells if r["actual"] == c and r["predicted"] == c)
        pc = sum(r["count"] for r in cells if r["predicted"] == c)
        ac = sum(r["count"] for r in cells if r["actual"] == c)
        p = tp / pc if pc else 0.0
        r_ = tp / ac if ac else 0.0
        f1 = 2 * p * r_ / (p + r_) if (p + r_) else 0.0
        rows.append((c, p, r_, f1, ac))
    correct = sum(r["count"] for r in cells if r["actual"] == r["predicted"])
    out = list(rows)
    out.append(("accuracy", None, None, correct / total if total else 0.0, total))
    if rows:
        m = len(rows)
        out.append(("macro avg", sum(x[1] for x in rows) / m, sum(x[2] for x in rows) / m,
                    sum(x[3] for x in rows) / m, total))
        w = total or 1
        out.append(("weighted avg", sum(x[1] * x[4] for x in rows) / w, sum(x[2] * x[4] for x in rows) / w,
                    sum(x[3] * x[4] for x in rows) / w, total))
    return spark.createDataFrame(out, "label string, precision double, recall double, f1_score double, support bigint")


def confusion_matrix(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Actual x predicted counts over every label pair, zeros included."""
    spark = predictions.sparkSession
    names = sorted(r[0] for r in labels.distinct().collect() if r[0] is not None)
    grid = spark.createDataFrame([(a, p) for a in names for p in names], "actual string, predicted string")
    counts = predictions.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    ).orderBy("actual", "predicted")


def labelled_lines(features: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame, int]:
    """Regime, cluster and cluster label per line of one profile's features; returns (rows, clusters, k)."""
    regimes = growth_regime(features)
    n = features.count()
    scaled = standardize_features(features)
    clusters = cluster_industries(scaled, seed=seed)
    k = cluster_count(n) if n >= 2 else 1
    if n < 2:
        lab = clusters.withColumn("cluster_label", F.lit("insufficient_data"))
    else:
        legend = cluster_legend(features, clusters).select("cluster_id", "cluster_label")
        lab = clusters.join(legend, "cluster_id")
    rows = join_lines(regimes.select(*KEY, "growth_regime"), lab, KEY)
    return rows, clusters, k
