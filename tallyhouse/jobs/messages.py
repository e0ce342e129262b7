"""Decode a message archive into a typed table."""

from pyspark.sql import DataFrame

from tallyhouse.operators.messages import decode_messages, filter_malformed_messages
from tallyhouse.sources.stored import StoredTable


def run_decode(messages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write decoded messages to ``decoded`` and raw malformed messages to ``quarantine``, both in ``output_dir``."""
    spark = messages_df.sparkSession
    decoded_df = StoredTable(spark, f"{output_dir}/decoded").overwrite(
        decode_messages(messages_df)
    )
    StoredTable(spark, f"{output_dir}/quarantine").overwrite(
        filter_malformed_messages(decoded_df)
    )
    return decoded_df
