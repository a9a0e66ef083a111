"""The run log: one appended row per stage execution, failures included."""

from __future__ import annotations

import json
import random
import time
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import SparkSession

from snapmart.schemas import RUN_LOG_SCHEMA

SUCCESS = "success"
FAILED = "failed"


def new_run_id() -> int:
    """A unique run id: microseconds since the epoch with random low bits.

    Ids need not be consecutive, only unique across writers.
    """
    return (time.time_ns() // 1000) * 1024 + random.SystemRandom().randrange(1024)


class RunLog:
    """Append-only run log stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(
        self,
        stage: str,
        status: str,
        records: int | None = None,
        duration_seconds: float | None = None,
        error: str | None = None,
        metadata: dict | None = None,
        run_timestamp: datetime | None = None,
    ) -> int:
        """Append one row and return its run id."""
        run_id = new_run_id()
        duration = (
            None
            if duration_seconds is None
            else Decimal(str(duration_seconds)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        )
        row = (
            run_id,
            run_timestamp or datetime.now(timezone.utc),
            stage,
            status,
            records,
            duration,
            error,
            None if metadata is None else json.dumps(metadata, sort_keys=True, default=str),
        )
        self.spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(self.path)
        return run_id

    @contextmanager
    def stage(self, stage: str, metadata: dict | None = None):
        """Time a stage and log it; the body sets ``result['records']``.

        A failure is logged with its error and re-raised.
        """
        result: dict = {"records": None, "metadata": dict(metadata or {})}
        start = time.monotonic()
        try:
            yield result
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            self.append(stage, FAILED, None, round(time.monotonic() - start, 2), error, result["metadata"])
            raise
        self.append(stage, SUCCESS, result["records"], round(time.monotonic() - start, 2), None, result["metadata"])

    def read(self):
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)
