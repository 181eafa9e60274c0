"""Deterministic holdout splits and model evaluation metrics."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat_ws, md5, substring

from tripleloom.sources.files import Files

logger = logging.getLogger(__name__)


def is_held_out(*uri_cols: str, sixteenths: int) -> Column:
    """Deterministically flag about `sixteenths` / 16 of the rows by the MD5 hash of their URIs."""
    return substring(md5(concat_ws(" ", *uri_cols)), 1, 1) < f"{sixteenths:x}"


@dataclass(frozen=True)
class Evaluation:
    """Hit counts on the holdout set for the model and a popularity baseline."""

    held_out: int
    model_hits: int
    baseline_hits: int

    @property
    def model_rate(self) -> float:
        return self.model_hits / max(self.held_out, 1)

    @property
    def baseline_rate(self) -> float:
        return self.baseline_hits / max(self.held_out, 1)

    def report(self, spark: SparkSession, output_dir: str) -> None:
        """Log the metrics and write them to `<output_dir>/evaluation.json`."""
        rates = {"model_rate": self.model_rate, "baseline_rate": self.baseline_rate}
        metrics_json = json.dumps({**asdict(self), **rates})
        logger.info("%s: %s", output_dir, metrics_json)
        Files(spark).create(f"{output_dir}/evaluation.json", metrics_json + "\n")
