"""The layered model built from the landed tables under one root.

raw (newest manifest-backed snapshot per registered dataset, each record
once) -> staging -> intermediate -> mart.  Each step is lazy; a caller that
uses a layer in several branches can pin it (``pin=("intermediate",)``),
which writes it once to the shared checkpoint folder instead of recomputing
the deduplication and join per branch.  Only the named layers are written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.config import RECORD_FIELDS
from indicator_mart.operators import modeling, snapshots, staging
from indicator_mart.session import reliable_checkpoint
from indicator_mart.sources.tables import Landed


@dataclass
class Layers:
    spark: SparkSession
    root: str
    pin: tuple[str, ...] = ()
    fields: tuple[str, ...] = RECORD_FIELDS  # raw fields to read; the others are NULL in every layer
    _cache: dict = field(default_factory=dict)

    @property
    def landed(self) -> Landed:
        return Landed(self.spark, self.root)

    def _pin(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            df = build()
            self._cache[name] = reliable_checkpoint(df) if name in self.pin else df
        return self._cache[name]

    @property
    def raw(self) -> DataFrame:
        t = self.landed
        return snapshots.latest_raw_records(t.records, t.manifests, t.registry, self.fields)

    @property
    def staging(self) -> DataFrame:
        return self._pin("staging", lambda: staging.build_staging(self.raw))

    @property
    def intermediate(self) -> DataFrame:
        return self._pin("intermediate", lambda: modeling.build_intermediate(self.staging))

    @property
    def mart(self) -> DataFrame:
        return self._pin("mart", lambda: modeling.build_area_mart(self.intermediate, self.landed.catalog))
