"""Deduplicate retried deliveries in a ticket stream. Rows with the same ``seq`` are duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_retries(tickets: DataFrame) -> DataFrame:
    """Deduplicate by ``seq``, however late rows arrive. The state store retains every ``seq``.

    Unlike a batch query, a stream does no map-side deduplication before the shuffle, so a delivery
    stuck in a retry loop would skew one task. Duplicates within each Arrow batch are therefore
    dropped first. Only ``seq`` leaves the JVM for that step.
    """
    is_first = arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()
    return tickets.filter(is_first("seq")).dropDuplicates(["seq"])


def _is_first_occurrence(seq: pa.Array) -> pa.Array:
    mask = np.zeros(len(seq), bool)
    mask[np.unique(seq, return_index=True)[1]] = True
    return pa.array(mask)
