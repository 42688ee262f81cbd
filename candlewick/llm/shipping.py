"""Broadcast variables that executors can deserialize without having this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class definition. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledPayload(value))


class _PickledPayload:
    """Wrapper that unpickles to its content. A plain broadcast pickles the class only by reference."""

    def __init__(self, content: object) -> None:
        self._pickled = cloudpickle.dumps(content)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
