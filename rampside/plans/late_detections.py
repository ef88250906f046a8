"""Incremental updates to a landings table from late-arriving runway detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.times import whole_seconds_between
from rampside.sources.keyed import MergedTable, hash_part
from rampside.sources.schemas import INTEGER, TEXT, TIME, schema

# Each struct starts with its load-order ID, so min() selects the first loaded record.
_FLIGHT_SCHEMA = schema(
    (INTEGER, "row_id"), (TEXT, c.RUNWAY), (TIME, c.LANDING, c.RAMP_ENTRY)
)
_DETECTION_SCHEMA = schema(
    (INTEGER, "detection_id"), (TEXT, c.RUNWAY), (TIME, c.LANDING)
)
_STATE_SCHEMA = schema(
    (TEXT, c.FLIGHT_ID), (_FLIGHT_SCHEMA, "flight"), (_DETECTION_SCHEMA, "detection")
)


class DetectedLandings:
    """State table holding each flight's first loaded row and first confirmed landing detection.

    Keeping the first of each makes merges idempotent and independent of batch boundaries and
    order. Partially written batches are never visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, _STATE_SCHEMA, _deduplicate_by_flight, hash_part(c.FLIGHT_ID)
        )

    def add_flights(self, flights: DataFrame) -> None:
        """Merge a batch of flight records."""
        self._merge(flights, "flight")

    def add_detections(self, detections: DataFrame) -> None:
        """Merge a batch of detections. Unmatched ones stay hidden until their flight is loaded."""
        self._merge(
            detections.filter(f"points_on_runway AND {c.RUNWAY} != ''"), "detection"
        )

    def compact(self) -> None:
        """Compact the table so that reads are a plain scan with no merge step."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return one row per flight, using the detected runway and landing time when available."""
        coalesce_exprs = [
            f"coalesce(detection.{n}, flight.{n}) AS {n}" for n in (c.RUNWAY, c.LANDING)
        ]
        id_columns = (c.FLIGHT_ID, "flight.row_id", "detection.detection_id")
        return (
            self._table.read()
            .filter("flight IS NOT NULL")
            .selectExpr(*id_columns, *coalesce_exprs, f"flight.{c.RAMP_ENTRY}")
            .replace("", None, c.RUNWAY)
            .withColumn(c.AMA_TAXI_TIME, whole_seconds_between(c.LANDING, c.RAMP_ENTRY))
            .drop(c.RAMP_ENTRY)
        )

    def _merge(self, rows: DataFrame, struct_name: str) -> None:
        struct_col = F.struct(_STATE_SCHEMA[struct_name].dataType.names).alias(
            struct_name
        )
        self._table.apply(
            _deduplicate_by_flight(
                rows.select(c.FLIGHT_ID, struct_col).to(_STATE_SCHEMA)
            )
        )


def _deduplicate_by_flight(rows: DataFrame) -> DataFrame:
    min_exprs = [F.expr(f"min({name}) AS {name}") for name in ("flight", "detection")]
    return rows.groupBy(c.FLIGHT_ID).agg(*min_exprs)
