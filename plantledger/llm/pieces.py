"""Encode documents to SentencePiece token ids and back, matching the sentencepiece library exactly.

Each direction is a single scan with no shuffle. The fixed-size vocabulary is broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from plantledger.llm.arrays import to_binary_array, to_byte_buffers
from plantledger.llm.piece_model import PieceModel
from plantledger.llm.tasks import Columns, map_slices, sanitize_text

# Keep slices small to leave worker memory for the word cache.
_SLICE_BYTES = 1 << 19


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Return doc_id, n_tokens and ``ids`` (little-endian 32-bit token ids, including BOS and EOS).

    ``round_trip`` adds a ``decoded`` column, which equals the input text except that U+2581 becomes
    a space. Null or empty text yields only BOS and EOS. Rows are encoded independently, so doc_id
    may be null or duplicated. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        ids, offsets = model.encode(batch["text"])
        special_ids = np.tile([model.begin_id, model.end_id], len(batch))
        ids = np.insert(ids, offsets.repeat(2)[1:-1], special_ids).astype("<u4")
        offsets = offsets + 2 * np.arange(len(offsets))
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            to_binary_array(ids.view(np.uint8), 4 * offsets),
        ]
        return [*columns, model.decode(ids, offsets)] if round_trip else columns

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_slices(
        docs.select("doc_id", sanitize_text()), encode_batch, schema, limit=_SLICE_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the packed ``ids`` produced by ``encode_pieces``, returning doc_id and text.

    Null ``ids`` decode to an empty string. An out-of-vocabulary token id fails the job.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        PieceModel(model_file)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = to_byte_buffers(batch["ids"])
        return batch["doc_id"], broadcast_model.value.decode(
            data.view("<u4"), offsets // 4
        )

    ids_df = encoded.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_slices(ids_df, decode_batch, "doc_id long, text string", by="ids")
