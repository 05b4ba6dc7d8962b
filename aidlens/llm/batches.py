"""Arrow batches of texts that stay small."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in batches of some ``BATCH_BYTES``, or one row if that is longer.

    Every core holds a batch both in its executor and in its Python worker, so the size of a batch counts several times.
    Spark reads the limit from the session when the job runs. It is set here unless the session has its own.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SETTING, None) is None:
        conf.set(_SETTING, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)
