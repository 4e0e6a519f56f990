"""Pack tokenized documents into fixed-capacity training sequences.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it maps rank ranges of
each length to sequences, so a piece's sequence and offset depend only on its length and rank.
"""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from rollmark.llm.blocks import apply_model
from rollmark.llm.patterns import Plan, plan_sequences
from rollmark.llm.steps import store
from rollmark.llm.tokens import ID_TYPE, Encoder
from rollmark.operators.ranking import with_running_count
from rollmark.session import create_local_df

CAPACITY = 1024
EOS_TOKEN_ID = 2

_PIECES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "ids": pa.binary()}))
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (token ids as little-endian uint32). Only documents longer
    than `capacity` are split, and only the first piece can be shorter. Null or empty text yields a single one-token
    piece. Rows with a null or duplicate id are processed like any other.
    """
    encoder = Encoder(tokenizer_file)
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    bytes_per_token = ID_TYPE.itemsize

    def split_tokens(ids: bytes) -> list[tuple[int, bytes]]:
        boundaries = [0, *reversed(range(len(ids) // bytes_per_token, 0, -capacity))]
        return [
            (start, ids[start * bytes_per_token : end * bytes_per_token])
            for start, end in pairwise(boundaries)
        ]

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_tokens(ids + eos_bytes) for ids in encoder.encode(texts)],
            _PIECES_TYPE,
        )

    pieces = apply_model(
        tokenize_batch, col("text"), "array<struct<start long, ids binary>>"
    )
    exploded = docs.select("doc_id", posexplode(pieces).alias("piece", "part"))
    length = (F.length("part.ids") / bytes_per_token).cast("long")
    return exploded.select(
        "doc_id", "piece", "part.start", length.alias("length"), "part.ids"
    )


def _build_slots(plan: Plan) -> list[tuple]:
    """Build one row per pattern and piece length, with its rank range and its first sequence id and offset."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, group in groupby(pattern):
            per_sequence = len(list(group))
            first_rank = n_assigned[length]
            n_assigned[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    n_assigned[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length`, preserving other columns.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by row hash, which keeps
    reruns deterministic and avoids skew when many rows share an id. Empty input produces no sequences.
    """
    pieces = store(
        pieces.drop("sequence_id", "offset").select("length", struct("*").alias("row"))
    )
    plan = plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity)
    # Safe to broadcast: a plan has only a few patterns per length, regardless of the number of pieces.
    slots = broadcast(
        create_local_df(pieces.sparkSession, _build_slots(plan), _SLOTS_SCHEMA)
    )

    ranked = with_running_count(
        pieces.withColumn("draw", xxhash64("row")), ["length"], ["draw"]
    )
    assigned = ranked.join(slots, "length").filter(
        "n_before >= first_rank AND n_before < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (n_before - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (n_before - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, and its pieces' `doc_ids` and `offsets` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
