"""Pack documents into fixed-length training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from siteledger.llm.bin_completion import pack_sizes
from siteledger.llm.frames import materialize_and_count, apply_text_udf
from siteledger.llm.tokens import TOKEN_DTYPE, TokenEncoder, default_tokenizer_path

_PIECES_SCHEMA = (
    "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)


def split_into_pieces(
    docs: DataFrame, capacity: int, end_token: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``.

    Each text is tokenized in full and ``end_token`` is appended; null or empty text yields only
    that token. Documents longer than ``capacity`` are split into pieces of that size, except that
    the first may be shorter. Token ids are little-endian 32-bit integers. Rows with a null or
    duplicate ``doc_id`` are included, and other columns are ignored. The tokenizer defaults to the
    one in ``TOKENIZER_DIR``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = TokenEncoder(tokenizer_path or default_tokenizer_path())

    def encode_pieces(text: str) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(encoder.encode(text), end_token).astype(TOKEN_DTYPE)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        bounds = enumerate(zip([0, *ends], ends))
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in bounds
        ]

    # With plain inline, Spark would add a filter for empty arrays and evaluate the UDF twice.
    return docs.select(
        "doc_id", F.inline_outer(apply_text_udf(docs, encode_pieces, _PIECES_SCHEMA))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 32_768, steps_per_piece: int = 20
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based only on ``length``.

    Pieces are hash-partitioned into pools of about ``pool_size``, so pools have the same length
    distribution regardless of ids or sources. Each pool is packed by bin completion in one task,
    for at most ``steps_per_piece`` search steps per piece. Every piece is assigned even if the
    search reaches that limit.

    Equal-length pieces are assigned in input order, and duplicate rows are packed separately. A
    length that is null or outside 1 to ``capacity`` gets a null sequence and offset. Empty input
    returns no rows. If only the plan is needed, drop ``token_ids`` first to avoid a large shuffle.
    Other columns are preserved unless they share a name with an output column.
    """
    # Materialize the row ids so that a retried task sees the same pool.
    indexed, n_pieces = materialize_and_count(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    n_pools = max(-(-n_pieces // pool_size), 1)

    def assign_sequences(pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        order = np.argsort(pool["serial"].to_numpy())
        sequences, offsets = _pack_pool(lengths, order, capacity, steps_per_piece)
        sequence_ids = sequences * n_pools + pool["pool"][0].as_py()
        assignments = (
            pa.array(values, mask=offsets < 0) for values in (sequence_ids, offsets)
        )
        return pa.table(
            [pool["piece"], *assignments], ["piece", "sequence_id", "offset"]
        )

    assignment_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    return (
        indexed.withColumn("pool", F.pmod(F.xxhash64("serial"), F.lit(n_pools)))
        .withColumn("length", F.zeroifnull("piece.length"))
        .groupBy("pool")
        .applyInArrow(
            assign_sequences, StructType([indexed.schema["piece"], *assignment_fields])
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _pack_pool(
    lengths: np.ndarray, order: np.ndarray, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's pool-local sequence index and offset. Invalid lengths get offset -1."""
    order = order[(lengths[order] >= 1) & (lengths[order] <= capacity)]
    sizes = lengths[order].tolist()
    rows_by_size = defaultdict(list)
    for row, size in zip(order.tolist()[::-1], sizes[::-1], strict=True):
        rows_by_size[size].append(row)

    sequences = np.zeros(len(lengths), np.int64)
    offsets = np.full(len(lengths), -1, np.int64)
    for sequence, bin_items in enumerate(
        pack_sizes(sizes, capacity, steps_per_piece * len(sizes))
    ):
        offset = 0
        for size in bin_items:
            row = rows_by_size[size].pop()
            sequences[row], offsets[row] = sequence, offset
            offset += size
    return sequences, offsets
