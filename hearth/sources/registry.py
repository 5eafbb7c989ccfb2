"""One entry point for every kind of source a control row can name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearth.sources import api
