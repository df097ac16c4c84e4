"""Apply a Python function to each file or tensor in a DataFrame, on the executors."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.arrays import slices
from fitloom.functions.codecs import DecodeError

ROWS_PER_BATCH = 32


def map_files(
    df: DataFrame,
    func: Callable[..., dict],
    input_cols: Sequence[str],
    schema: str,
    reason: str | None = None,
) -> DataFrame:
    """Apply `func` to `input_cols` in each row, replacing the first of them with the output columns in `schema`.

    If `func` raises DecodeError, the row is dropped, or kept with the error message if `reason` names
    a column for it. Results are emitted in small batches, since they can be far larger than the files.
    """
    result_schema = StructType.fromDDL(
        f"{schema}, {reason} string" if reason else schema
    )
    passthrough_cols = [
        name
        for name in df.columns
        if name != input_cols[0] and name not in result_schema.names
    ]
    result_type = pa.struct(to_arrow_schema(result_schema))

    def process_row(*values) -> dict | None:
        try:
            return func(*values)
        except DecodeError as error:
            return {reason: str(error)} if reason else None

    def process_batches(batches):
        for batch in slices(batches, ROWS_PER_BATCH):
            results = pa.array(
                list(
                    map(process_row, *(batch[name].to_pylist() for name in input_cols))
                ),
                result_type,
            )
            output_batch = pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results.flatten()],
                [*passthrough_cols, *result_type.names],
            )
            yield (
                output_batch.filter(results.is_valid())
                if results.null_count
                else output_batch
            )

    return df.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *result_schema]),
    )
