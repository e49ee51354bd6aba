"""A copy of the message log that can leave the company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.card_numbers import replace_cards
from chargeflow.sources.store import read_table, write_table
from chargeflow.sources.tables import LOG_COLUMNS

SHORTEST_SECRET = 16


def pseudonymize_log(log: DataFrame, secret: bytes, output_dir: str) -> DataFrame:
    """Store the log with a pseudonym in place of every card number, and return it.

    Every row stays, and all columns but ``body`` are as they were. Equal cards get equal pseudonyms
    in every run with the same ``secret``, so sessions and card histories are intact; nobody can
    compute them without it. It is never written. A body that is not a JSON object becomes NULL, as
    it may hold a card number that can't be found.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"a secret of fewer than {SHORTEST_SECRET} bytes can be guessed")
    rows = log.select([F.col(c).cast("string").alias(c) for c in LOG_COLUMNS])
    write_table(rows.mapInArrow(replace_cards(secret, "body"), rows.schema), output_dir)
    return read_table(log.sparkSession, output_dir)
