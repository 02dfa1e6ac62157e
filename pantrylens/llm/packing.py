"""Pack documents, in order, into fixed-length sequences by dynamic programming.

Splitting at a document boundary is free, while splitting at a sentence boundary or mid-sentence
incurs a penalty. The packer chooses the splits that minimize total padding plus penalties.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import Columns, map_batches, iter_text_chunks
from pantrylens.llm.memo import build_once_per_worker
from pantrylens.llm.tables import text_hash
from pantrylens.llm.word_encoder import EncodedTexts, WordEncoder
from pantrylens.llm.words import concat_ranges, sorted_distinct

# Splits are optimal within a text chunk of this size, which bounds a task's memory use.
PACKING_CHUNK_BYTES = 1 << 22
SEQUENCES_PER_TASK = 1 << 32

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id, and split penalties.

    Each penalty (`sentence_price`, `forced_price`) is the number of padding tokens worth adding to
    avoid that kind of split. A long sentence can be split after every `forced_step` tokens.
    """

    end_id: int
    length: int = 4096
    sentence_price: int = 32
    forced_price: int = 128
    forced_step: int = 128

    def __post_init__(self) -> None:
        if min(self.length, self.forced_step) < 1:
            raise ValueError("length and forced_step must be at least 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document piece, with its token `ids` and document and sequence offsets.

    `docs` has `doc_id` and `text`. Documents are sorted by `order_by` if given, and are otherwise
    packed in stored order without a shuffle. Sorting pieces by `sequence_id` and `offset` restores
    that order. Sequence ids are increasing but not consecutive. Each sequence is filled from
    offset 0 without gaps, and the remainder is padding. `ids` holds little-endian unsigned
    32-bit integers, which a data loader can use without decoding.

    A null or empty text encodes to just `end_id`, and a long one spans several sequences. Every row
    is packed, including duplicates and rows with a null id. Sort ties are broken by text hash.
    Other columns are ignored, and empty input produces an empty result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_config = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    if order_by:
        sort_keys = [*order_by, text_hash()]
        docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_batches(
        texts,
        lambda batches: _pack_partition(batches, encoder_config, settings),
        PIECE_SCHEMA,
    )


def find_min_cost_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the minimum-cost splits from the first position to the last, at most `length` apart.

    `positions` must be increasing. Reaching `j` from `i` costs
    `length - (positions[j] - positions[i]) + penalties[j]`. Adding its position to each best cost
    removes `i` from all but one term, so the best predecessor is a sliding-window minimum, which a
    monotonic queue yields in amortized constant time.
    """
    predecessors = [0] * len(positions)
    window = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - window[0][1] > length:
            window.popleft()
        cost, _, predecessors[index] = window[0]
        cost += length + penalties[index]
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_candidate_splits(
    encoded: EncodedTexts, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    natural_splits = sorted_distinct(
        np.concatenate([encoded.bounds, encoded.sentence_ends])
    )
    step = min(settings.forced_step, settings.length)
    forced_counts = (np.diff(natural_splits) - 1) // step
    forced_splits = np.repeat(
        natural_splits[:-1], forced_counts
    ) + step * concat_ranges(np.ones_like(forced_counts), forced_counts)
    positions = np.sort(np.concatenate([natural_splits, forced_splits]))
    penalties = np.full(len(positions), settings.sentence_price)
    penalties[np.searchsorted(positions, forced_splits)] = settings.forced_price
    penalties[np.searchsorted(positions, encoded.bounds)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder_config: Broadcast,
    settings: PackingSettings,
) -> Iterator[Columns]:
    """Pack a partition chunk by chunk. Each chunk continues the previous chunk's last sequence."""
    sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
    filled_tokens = 0
    for chunk in iter_text_chunks(batches, PACKING_CHUNK_BYTES):
        encoded = build_once_per_worker(encoder_config, WordEncoder).encode(
            chunk["text"], settings.end_id
        )
        positions, penalties = _find_candidate_splits(encoded, settings)
        if filled_tokens:
            positions = [-filled_tokens, *positions]
            penalties = [0, *penalties]
        splits = np.array(find_min_cost_splits(positions, penalties, settings.length))
        bounds = np.union1d(splits[1:], encoded.bounds)
        starts = bounds[:-1]
        doc_indices = np.searchsorted(encoded.bounds, starts, side="right") - 1
        sequence_indices = np.searchsorted(splits, starts, side="right") - 1
        yield [
            chunk["doc_id"].take(doc_indices),
            starts - encoded.bounds[doc_indices],
            np.diff(bounds),
            np.diff(encoded.bounds)[doc_indices],
            sequence_id + sequence_indices,
            starts - splits[sequence_indices],
            [
                ids.tobytes()
                for ids in np.split(encoded.ids.astype("<u4"), bounds[1:-1])
            ],
        ]
        sequence_id = sequence_id + len(splits) - 2
        filled_tokens = int(splits[-1] - splits[-2])
