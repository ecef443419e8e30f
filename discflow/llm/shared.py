"""Objects of this package that every task needs, sent once per worker."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its class, which workers need not have
    installed. Read it with ``shared``."""
    return spark.sparkContext.broadcast([cloudpickle.dumps(value)])


def shared(sent: Broadcast) -> Any:
    """The object, unpacked once per worker. What it remembers, such as a
    cache, lasts from one task to the next."""
    box = sent.value
    if len(box) == 1:
        box.append(pickle.loads(box[0]))
    return box[1]
