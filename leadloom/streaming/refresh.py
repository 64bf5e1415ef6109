"""Continuous retraining of the national model from a stream of impressions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from leadloom.config import Settings
from leadloom.operators.profiles import PROFILE
from leadloom.operators.sampling import compute_sampling_rates
from leadloom.sources.master_list import model_width
from leadloom.sources.tables import SnapshotTable, UpsertTable
from leadloom.streaming.runner import start_foreach_batch
from leadloom.streaming.views import build_streaming_points
from leadloom.training.trainer import as_national, fit_models


class ModelRefresh:
    """Upserts the ``points`` table and writes a new ``model`` table version for each micro-batch.

    Each version is one ``model_id, weights, n_users, n_leads`` row that scoring can use directly.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self.folder = folder
        self.settings = settings
        self.points = UpsertTable(spark, f"{folder}/points", PROFILE)
        self.model = SnapshotTable(spark, f"{folder}/model")

    def start(
        self, impressions: DataFrame, master: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start training on an impression stream, resuming from the saved points and weights."""
        changes = build_streaming_points(impressions, master, self.settings.segments)
        refresh = partial(self._refresh, model_width(master))
        return start_foreach_batch(changes, refresh, self.folder, interval)

    def _refresh(self, n_features: int, changes: DataFrame, batch_id: int) -> None:
        self.points.upsert(changes)
        if self.model.notes().get("batch_id") == batch_id:
            return
        points = self.points.read()
        rates = compute_sampling_rates(points, self.settings.sampling)
        examples = as_national(points.withColumn("weight", rates.expected_copies))
        initial_model = self.model.read() if self.model.exists() else None
        new_model = fit_models(
            examples, n_features, self.settings.descent, initial_model
        ).select(
            "model_id",
            "weights",
            lit(rates.n_users).cast("bigint").alias("n_users"),
            lit(rates.n_leads).cast("bigint").alias("n_leads"),
        )
        self.model.replace(new_model, batch_id=batch_id)
