"""Segmentation and its diagnostics: scaling, two-stage k-means, Ward tree, PCA.

Fitted models are saved below ``model_dir`` (by default a folder of the
session's shared work root keyed by the table folder).  A saved model is
reused instead of refitting; a damaged one raises instead of being
replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.columns import as_date
from lapsewise.functions.stored import commit, current, latest, published, written
from lapsewise.models import clustering, hierarchy
from lapsewise.models.pca import Components
from lapsewise.models.persistence import load_or_fit, require_saved
from lapsewise.models.scaling import MinMaxScaler, profile_vector
from lapsewise.operators import cleaning, profile
from lapsewise.plans.tables import micro_centroids, order_lines
from lapsewise.schema import PROFILE_FEATURES
from lapsewise.session import dataset_folder

# Names of the twelve centroid positions of the usual five-channel vocabulary.
CENTROID_FEATURES = PROFILE_FEATURES + ["fav_channel_0", "fav_channel_1", "fav_channel_2", "fav_channel_4"]


def default_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return dataset_folder(spark, tables_dir, "models")


def _model_dir(spark: SparkSession, tables_dir: str, model_dir: str | None) -> str:
    return (model_dir or default_model_dir(spark, tables_dir)).rstrip("/")


def saved_vocabulary(spark: SparkSession, lines: DataFrame, model_dir: str, fit_missing: bool = True) -> DataFrame:
    """The channel vocabulary saved with the models, fitted and saved when absent."""
    path = f"{model_dir}/vocabulary"
    if not fit_missing:
        require_saved(spark, path, "the channel vocabulary")
    if current(spark, path) is None:
        published(cleaning.channel_vocabulary(lines).coalesce(1), path)
    return latest(spark, path)


def profile_from_lines(lines: DataFrame, vocab: DataFrame) -> DataFrame:
    """Client profiles with the channel flags of ``vocab``; channels it lacks have no flag."""
    return profile.client_profile(cleaning.complete_lines(lines), vocab)


def fitted_scaler(spark: SparkSession, vectors: DataFrame, path: str, fit_missing: bool = True) -> MinMaxScaler:
    if not fit_missing:
        require_saved(spark, path, "the profile scaler")
    return load_or_fit(
        spark,
        path,
        lambda p: MinMaxScaler.load(spark, p),
        lambda: MinMaxScaler.fit(vectors),
        lambda m, p: m.save(spark, p),
    )


def _kmeans(
    spark: SparkSession, path: str, points: DataFrame, column: str, k: int, seed: int, fit_missing: bool = True
) -> KMeansModel:
    if not fit_missing:
        require_saved(spark, path, "a k-means clusterer")

    def fit():
        return clustering.fit_kmeans(points, k, seed, column)

    def save(model: KMeansModel, p: str) -> None:
        model.write().overwrite().save(p)

    return load_or_fit(spark, path, KMeansModel.load, fit, save)


def scaled_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client_id, scaled) with a scaler fitted on these clients."""
    lines = order_lines(spark, tables_dir)
    # Client grain, read by the fit and again by the transform.
    vectors = written(profile_vector(profile_from_lines(lines, cleaning.channel_vocabulary(lines))), "profile-vectors")
    return MinMaxScaler.fit(vectors).transform(vectors)


def minmax_scaled_profile(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Client profiles as vectors scaled to [0, 1]; the scaler's minima and maxima are saved."""
    lines = order_lines(spark, tables_dir)
    vectors = written(profile_vector(profile_from_lines(lines, cleaning.channel_vocabulary(lines))), "profile-vectors")
    scaler = MinMaxScaler.fit(vectors)
    commit(spark, f"{_model_dir(spark, tables_dir, model_dir)}/profile_scaler", lambda f: scaler.save(spark, f"{f}/model"))
    return scaler.transform(vectors)


def _stage_one(spark: SparkSession, lines: DataFrame, model_dir: str, k: int, seed: int, fit_missing: bool = True):
    vocab = saved_vocabulary(spark, lines, model_dir, fit_missing)
    vectors = written(profile_vector(profile_from_lines(lines, vocab)), "profile-vectors")
    scaler = fitted_scaler(spark, vectors, f"{model_dir}/scaler", fit_missing)
    scaled = written(scaler.transform(vectors), "scaled-profiles")
    model = _kmeans(spark, f"{model_dir}/micro_kmeans", scaled, "scaled", k, seed, fit_missing)
    return scaled, model, scaler.width


def micro_clusters(
    spark: SparkSession, tables_dir: str, k: int = 500, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """First stage: every client's micro-cluster and that cluster's centre."""
    scaled, model, width = _stage_one(spark, order_lines(spark, tables_dir), _model_dir(spark, tables_dir, model_dir), k, seed)
    return clustering.micro_clusters(scaled, model, width)


def macro_segments(
    spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """Second stage on the saved micro-cluster centres, each centre weighing the same."""
    centres = micro_centroids(spark, tables_dir)
    width = centres.agg(F.max(F.size("centroid"))).first()[0]
    path = f"{_model_dir(spark, tables_dir, model_dir)}/given_centres_kmeans"
    model = _kmeans(spark, path, centres, "centroid", k, seed)
    return clustering.macro_segments(centres, model, width)


def _segment_map(
    spark: SparkSession, folder: str, model: KMeansModel, width: int, segments: int, seed: int, fit_missing: bool
) -> DataFrame:
    """(micro_cluster, segment), settled when the models are first fitted.

    The saved map is used from then on, so a segment keeps its number, and with it
    its churn classifier, whatever clients come later.
    """
    path = f"{folder}/segment_map"
    if not fit_missing:
        require_saved(spark, path, "the segment of each micro-cluster")
    if current(spark, path) is None:
        centres = clustering.model_centres(model, spark)
        second = _kmeans(spark, f"{folder}/segment_kmeans", centres, "centroid", segments, seed)
        mapping = clustering.macro_segments(centres, second, width).select("micro_cluster", "segment")
        published(mapping.coalesce(1), path)
    return latest(spark, path)


def segment_clients(
    spark: SparkSession,
    tables_dir: str,
    micro_k: int = 500,
    segments: int = 3,
    seed: int = 0,
    model_dir: str | None = None,
    fit_missing: bool = True,
) -> DataFrame:
    """Whole segmentation: every client's micro-cluster and segment.

    Saves (or reuses) the channel vocabulary, the scaler and both k-means
    models, and writes the assignment table next to them.  With
    ``fit_missing=False`` every model must already be saved.
    """
    folder = _model_dir(spark, tables_dir, model_dir)
    assignment = place_clients(spark, order_lines(spark, tables_dir), folder, micro_k, segments, seed, fit_missing)
    return published(assignment, f"{folder}/assignment")


def place_clients(
    spark: SparkSession, lines: DataFrame, folder: str, micro_k: int, segments: int, seed: int, fit_missing: bool
) -> DataFrame:
    """(client_id, micro_cluster, segment) of the clients of ``lines``, under the models saved in ``folder``."""
    scaled, model, width = _stage_one(spark, lines, folder, micro_k, seed, fit_missing)
    mapping = _segment_map(spark, folder, model, width, segments, seed, fit_missing)
    micro = clustering.assign_with_model(scaled, model, "scaled", "micro_cluster")
    return micro.join(mapping, "micro_cluster").select("client_id", F.col("micro_cluster").cast("int"), "segment")


def segmentation_update_run(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date | str = "2019-06-30",
    micro_k: int = 500,
    segments: int = 3,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Where every client stood when the segmentation was fitted on ``first_day``, and where it stands now.

    Only lines ordered by that day fit the models, which are saved and reused. All lines are
    then placed under them without a further fit, so segment numbers keep their meaning.
    """
    folder = f"{_model_dir(spark, tables_dir, model_dir)}/as_of={first_day}"
    lines = order_lines(spark, tables_dir)
    known = lines.where(F.col("date_order") <= as_date(first_day))
    before = place_clients(spark, known, folder, micro_k, segments, seed, True)
    after = place_clients(spark, lines, folder, micro_k, segments, seed, False)
    before = before.select("client_id", F.col("micro_cluster").alias("old_micro_cluster"), F.col("segment").alias("old_segment"))
    moved = after.join(before, "client_id", "left")
    columns = ["client_id", "old_micro_cluster", "old_segment", "micro_cluster", "segment"]
    return published(moved.select(*columns), f"{folder}/assignment")


def assign_to_given_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's nearest saved micro-cluster centre and its distance."""
    return clustering.nearest_centre(scaled_profile(spark, tables_dir), micro_centroids(spark, tables_dir))


def centroid_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved centres with named coordinates and their number of clients."""
    centres = micro_centroids(spark, tables_dir)
    counts = (
        assign_to_given_centroids(spark, tables_dir)
        .groupBy("micro_cluster")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_clients"))
    )
    names = PROFILE_FEATURES + [f"fav_flag_{i}" for i in range(1, 5)]
    return centres.join(counts, "micro_cluster", "left").select(
        "micro_cluster",
        *[F.col("centroid")[i].alias(name) for i, name in enumerate(names)],
        F.coalesce(F.col("n_clients"), F.lit(0)).cast("bigint").alias("n_clients"),
    )


TREE_COLUMNS = ["node", "left", "right", "size", "ward_cost", "height_actual", "height_max", "height_l2"]


def cluster_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward merge tree of the saved centres with three kinds of height."""
    return hierarchy.ward_tree(micro_centroids(spark, tables_dir)).select(*TREE_COLUMNS)


def hierarchy_cut(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Groups of the saved centres after undoing the top k - 1 merges of their Ward tree."""
    centres = micro_centroids(spark, tables_dir)
    return hierarchy.cut_tree(hierarchy.ward_tree(centres), centres, k)


def profile_hierarchy(
    spark: SparkSession, tables_dir: str, k: int = 500, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """Dendrogram data of the fitted micro-cluster centres (fitting or reusing stage one)."""
    centres = (
        micro_clusters(spark, tables_dir, k, seed, model_dir)
        .select("micro_cluster", "centroid")
        .dropDuplicates(["micro_cluster"])
    )
    return hierarchy.ward_tree(centres).select(*TREE_COLUMNS)


def _centroid_components(spark: SparkSession, tables_dir: str, model_dir: str | None) -> Components:
    comps = Components.fit(micro_centroids(spark, tables_dir), "centroid", 6)
    commit(spark, f"{_model_dir(spark, tables_dir, model_dir)}/centroid_pca", lambda f: comps.save(spark, f"{f}/model"))
    return comps


def pca_of_centroids(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The saved centres on their first six principal components."""
    comps = _centroid_components(spark, tables_dir, model_dir)
    return comps.transform(micro_centroids(spark, tables_dir), "micro_cluster", "centroid")


def pca_loadings(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Weight of each profile feature in each component, with explained variance ratios."""
    comps = _centroid_components(spark, tables_dir, model_dir)
    return comps.loadings(spark, CENTROID_FEATURES)


def client_pca_coordinates(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every client's scaled profile projected on the centres' components."""
    comps = _centroid_components(spark, tables_dir, model_dir)
    return comps.transform(scaled_profile(spark, tables_dir), "client_id", "scaled")


def segment_pca_view(
    spark: SparkSession, tables_dir: str, seed: int = 0, model_dir: str | None = None
) -> DataFrame:
    """Fitted micro-cluster centres on their six components, with their segment."""
    folder = _model_dir(spark, tables_dir, model_dir)
    scaled, model, width = _stage_one(spark, order_lines(spark, tables_dir), folder, 500, seed)
    mapping = _segment_map(spark, folder, model, width, 3, seed, True)
    micro = clustering.micro_clusters(scaled, model, width)
    centres = written(micro.groupBy("micro_cluster").agg(F.first("centroid").alias("centroid")), "fitted-centres")
    comps = Components.fit(centres, "centroid", min(6, width))
    commit(spark, f"{folder}/fitted_centroid_pca", lambda f: comps.save(spark, f"{f}/model"))
    coords = comps.transform(centres, "micro_cluster", "centroid")
    return coords.join(mapping, "micro_cluster")
