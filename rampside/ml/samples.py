"""Sample feature and target rows, stored alongside a model as a reference for deployment."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rampside.columns import AIRPORT, AIRPORT_FLIGHT_KEY, FLIGHT_ID
from rampside.operators.sampling import sample_per_group
from rampside.session import run_concurrently
from rampside.sources import files
from rampside.sources.partitioned import AirportTable
from rampside.sources.workspace import materialize

SAMPLE_SIZE = 10
SAMPLE_SEED = 1234


def export_sample(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    output_dir: str,
    airports: Iterable[str],
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample once, write feature and target CSVs per airport, and return the two joined."""
    spark = df.sparkSession
    airport_codes = list(airports)
    examples_df = df.select(*AIRPORT_FLIGHT_KEY, *features, target)
    sample_df = materialize(
        sample_per_group(examples_df, [AIRPORT], FLIGHT_ID, size, seed)
    )

    def export_csv(name: str, columns: Sequence[str]) -> DataFrame:
        table = AirportTable(
            spark,
            files.join(output_dir, name),
            sample_df.select(*columns).schema,
            "csv",
        )
        table.replace(sample_df, airport_codes)
        return table.read().fillna({FLIGHT_ID: ""})

    features_df, targets_df = run_concurrently(
        spark,
        partial(
            export_csv, "features", [AIRPORT, "sample_number", FLIGHT_ID, *features]
        ),
        partial(export_csv, "targets", [*AIRPORT_FLIGHT_KEY, target]),
    )
    return features_df.join(targets_df, AIRPORT_FLIGHT_KEY).select(
        *features_df.columns, target
    )
