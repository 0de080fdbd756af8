"""Base class and parameter helper for this package's custom pipeline stages."""

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, description: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, description)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all of its state in params, so it can be saved and loaded with its pipeline."""

    def __init__(self, **values: object) -> None:
        super().__init__()
        self._set(**values)
