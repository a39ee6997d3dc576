"""Warehouse build log. The latest record identifies which models are mutually consistent and safe to read."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from subtide.business import Period
from subtide.sources import files

_BUILD_LOG_FOLDER = "_builds"


class BuildSettings(NamedTuple):
    """Input settings for a build. ``restatement`` is a directory of updated subscriptions and their models."""

    source: str
    as_of: date
    period: Period
    restatement: str | None = None


class BuildRecord(NamedTuple):
    """A build's settings and the status of each model under those settings."""

    settings: BuildSettings
    statuses: Mapping[str, str]

    @classmethod
    def latest(cls, spark: SparkSession, warehouse_path: str) -> BuildRecord | None:
        """Load the warehouse's latest build record, or return ``None`` if the log is empty."""
        if not (record_number := _get_latest_record_number(spark, warehouse_path)):
            return None
        payload = json.loads(
            files.read_text(spark, _record_path(warehouse_path, record_number))
        )
        period = Period(
            *(bound and date.fromisoformat(bound) for bound in payload["period"])
        )
        settings = BuildSettings(
            payload["source"],
            date.fromisoformat(payload["as_of"]),
            period,
            payload.get("restatement"),
        )
        return cls(settings, payload["statuses"])

    def with_statuses(self, updates: Mapping[str, str]) -> BuildRecord:
        """Return a copy of this record with the given model statuses updated."""
        return self._replace(statuses={**self.statuses, **updates})

    def append(self, spark: SparkSession, warehouse_path: str) -> None:
        """Atomically append this record to the build log."""
        text = json.dumps(
            {**self.settings._asdict(), "statuses": self.statuses},
            default=date.isoformat,
            indent=1,
        )
        files.write_text(
            spark,
            _record_path(
                warehouse_path, _get_latest_record_number(spark, warehouse_path) + 1
            ),
            text,
        )


def _record_path(warehouse_path: str, record_number: int) -> str:
    return files.join(warehouse_path, _BUILD_LOG_FOLDER, f"{record_number:08d}.json")


def _get_latest_record_number(spark: SparkSession, warehouse_path: str) -> int:
    filenames = files.list_names(
        spark, files.join(warehouse_path, _BUILD_LOG_FOLDER), "*.json"
    )
    return max(
        (int(filename.removesuffix(".json")) for filename in filenames), default=0
    )
