"""Model releases: the models and related artifacts of one training run, stored under one prefix.

::

    <prefix>/models/          models, partitioned by model id
    <prefix>/master_list/     the entries needed to interpret the weights
    <prefix>/master_list.csv  CSV export of the master list for people and other systems
    <prefix>/json/            one coefficient file per model
    <prefix>/reports/         top features, accuracy, rejected lines
    <prefix>/_PUBLISHED       written last; holds the publish time and the lead and ignored ids
    <prefix>/_WITHDRAWN       marks the release as withdrawn from service

Only published releases can be used for scoring, and a published release is immutable.
"""

from __future__ import annotations

import json
import logging
import time
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadloom.config import NATIONAL_MODEL_ID, SegmentRules
from leadloom.functions.fields import null_to_empty
from leadloom.sources.paths import StoragePath
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import AppendTable, SnapshotTable

logger = logging.getLogger(__name__)


class ModelSet(NamedTuple):
    """Model weights with the master list and segment rules needed to interpret them."""

    master: DataFrame
    models: DataFrame
    rules: SegmentRules = SegmentRules()


class Release:
    """The models and artifacts stored under one prefix."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.spark = spark
        self.prefix = prefix.rstrip("/")
        self.folder = StoragePath(spark, self.prefix)
        self.name = self.folder.name
        self.json_folder = f"{self.prefix}/json"
        self.master_file = f"{self.prefix}/master_list.csv"
        self.reports_folder = f"{self.prefix}/reports"
        self._models = AppendTable(spark, f"{self.prefix}/models")
        self._master = SnapshotTable(spark, f"{self.prefix}/master_list")
        self._published = self.folder / "_PUBLISHED"
        self._withdrawn = self.folder / "_WITHDRAWN"

    @classmethod
    def in_service(cls, spark: SparkSession, path: str) -> Release:
        """Return the published release at `path`, or else the latest non-withdrawn one under it."""
        if cls(spark, path).is_published():
            return cls(spark, path)
        candidates = (
            cls(spark, folder.uri) for folder in StoragePath(spark, path).children()
        )
        active = [
            rel for rel in candidates if rel.is_published() and not rel.is_withdrawn()
        ]
        if not active:
            raise FileNotFoundError(f"no published release at or in {path}")
        return max(
            active, key=lambda rel: (rel._record().get("published_ns", 0), rel.name)
        )

    def is_published(self) -> bool:
        """Return whether the release has been published."""
        return self._published.exists()

    def is_withdrawn(self) -> bool:
        """Return whether the release has been withdrawn from service."""
        return self._withdrawn.exists()

    def has_models(self) -> bool:
        """Return whether any model write has been committed."""
        return self._models.exists()

    def has_national_model(self) -> bool:
        """Return whether there is a national fallback for metros without their own model."""
        return (self._models.path / f"model_id={NATIONAL_MODEL_ID}").exists()

    def begin(self) -> None:
        """Check that the release is unpublished and archive any models from an incomplete run."""
        self._require_unpublished()
        self._models.path.set_aside()

    def save(self, models: DataFrame) -> None:
        """Atomically append ``model_id, weights`` rows, including any additional columns."""
        self._require_unpublished()
        repartitioned = models.repartition(
            self.spark.sparkContext.defaultParallelism, "model_id"
        )
        self._models.append(repartitioned, partition_by=["model_id"])

    def publish(self, master: DataFrame, rules: SegmentRules = SegmentRules()) -> None:
        """Store the list and rules that the models were trained on, and open them to scoring."""
        self._require_unpublished()
        self._models.recover()
        self._master.replace(master)
        metadata = {"published_ns": time.time_ns(), "rules": asdict(rules)}
        self._published.create_text(json.dumps(metadata))

    def withdraw(self) -> None:
        """Withdraw this release in favor of the previous one. It can still be loaded by prefix."""
        self._record()
        if not self.is_withdrawn():
            self._withdrawn.create_text("")

    def load(self) -> ModelSet:
        """Load the model set for scoring, logging a warning if the national model is missing."""
        model_set = ModelSet(self.master_list(), self.models(), self.rules())
        if not self.has_national_model():
            logger.warning(
                "%s has no national model: metros without one score 0.5", self.prefix
            )
        return model_set

    def saved_so_far(self) -> DataFrame:
        """Return one row per committed save of a model, whether or not the release is published."""
        if not self.is_published():
            self._models.recover()
        # An empty partition value is read back as null.
        return self._models.read().withColumn("model_id", null_to_empty("model_id"))

    def models(self) -> DataFrame:
        """Return the ``model_id, weights`` rows of a published release."""
        self._record()
        # Scoring joins the models twice; materialize them so each model file is opened only once.
        return materialize(self.saved_so_far().select("model_id", "weights"))

    def master_list(self) -> DataFrame:
        """The entries of the master list as they were when the models were trained."""
        return self._master.read()

    def rules(self) -> SegmentRules:
        """The lead and ignored ids that the models were trained with."""
        saved_rules = self._record().get("rules", {})
        return SegmentRules(**{name: tuple(ids) for name, ids in saved_rules.items()})

    def report(self, name: str) -> SnapshotTable:
        """Return the table for the named report."""
        return SnapshotTable(self.spark, f"{self.reports_folder}/{name}")

    def _record(self) -> dict:
        if not self.is_published():
            raise FileNotFoundError(f"{self.prefix} holds no published release")
        return json.loads(self._published.read_text() or "{}")

    def _require_unpublished(self) -> None:
        if self.is_published():
            raise FileExistsError(
                f"{self.prefix} is published and cannot change; choose a new one"
            )
