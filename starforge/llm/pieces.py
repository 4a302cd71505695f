"""SentencePiece encoding (using batched Viterbi search) and decoding. Neither requires a shuffle.

Texts are split into words at boundaries that no piece can span. Distinct words of equal length are
stacked into a matrix and processed one character position at a time. The hashes of all substrings
ending at that position are looked up in the sorted piece keys, and the best-scoring match becomes
the word's backpointer.

For a unigram model, the result is the highest-scoring path. For a BPE model, it is the path that
merging would produce. This is the only path in which every adjacent pair of pieces would remain
separate if that pair were encoded on its own, so the same search finds it once all other
transitions are disallowed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from starforge.llm.batches import (
    slice_by_size,
    map_texts,
    sizes_to_offsets,
    pack_rows,
    unpack_rows,
)
from starforge.llm.corpus import sanitize_text, expand_struct
from starforge.llm.hashing import GOLDEN_RATIO_64, SortedKeyIndex, to_code_points
from starforge.llm.piece_model import PieceModel, hash_char_pairs

# Longer words are too rare to batch. They use the library's scalar encoder, which gives the same ids.
MAX_BATCHED_WORD_LENGTH = 2048

_SLICE_BYTES = 4 << 20
_MATRIX_CELLS = 1 << 16
_PAIR_CACHE_BITS = 20
_DECODE_BATCH_SIZE = 1 << 20
_UTF8_WIDTH_BOUNDS = (0, 0x80, 0x800, 0x10000)


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Add a ``piece_ids`` column matching the ``sentencepiece`` library's encoding of each full text.

    If ``decode`` is set, also add ``decoded_text``, decoded from those ids in the same task. It
    differs from the input only where the model is lossy: normalisation, a literal U+2581, and
    unknown characters if the model has no byte fallback.

    Null and empty texts produce an empty list. Rows are encoded independently and are not
    deduplicated. Ties between unigram paths go to the one with the longer last piece. Existing
    columns with the same names are overwritten.
    """
    fields = {"piece_ids": "array<int>"} | (
        {"decoded_text": "string"} if decode else {}
    )

    def make_batch_encoder():
        encoder = PieceEncoder(model)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            columns = [ids, decode_ids(model, ids)] if decode else [ids]
            return pa.StructArray.from_arrays(columns, list(fields))

        return encode_batch

    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    return expand_struct(
        docs,
        map_texts(
            make_batch_encoder, schema, sanitize_text(), slice_bytes=_SLICE_BYTES
        ),
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``piece_ids`` column into a ``decoded_text`` column.

    A null or empty list decodes to an empty string. Control pieces are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.list_value_length(ids).to_numpy(), _DECODE_BATCH_SIZE)
        return pa.concat_arrays([decode_ids(model, ids[rows]) for rows in slices])

    ids = coalesce("piece_ids", array().cast("array<int>"))
    return encoded_df.withColumn("decoded_text", arrow_udf(decode, "string")(ids))


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of ids to text. The lists must not be null."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = unpack_rows(model.surfaces.take(ids))
    offsets = piece_offsets[sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())]
    dummy_prefix = b" " if model.adds_space else b""
    rows = pack_rows(data, offsets).to_pylist()
    return pa.array(
        [row.removeprefix(dummy_prefix).decode(errors="replace") for row in rows],
        pa.string(),
    )


class PieceEncoder:
    """A per-task encoder with a fixed-size cache of BPE transition checks."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._keys = SortedKeyIndex(model.keys)
        self._longest = int(model.widths.max())
        self._verdicts = np.full(1 << _PAIR_CACHE_BITS, -1)
        self._normalizer, self._scalar_encoder = (
            sentencepiece.SentencePieceProcessor(model_proto=proto)
            for proto in (model.serialized, model.serialized_without_normalizer)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids. The texts must not be null."""
        code_points, offsets = to_code_points(
            self._normalizer.normalize(texts.to_pylist())
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._model.bridged_pairs[hash_char_pairs(code_points)]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_rows(code_points, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(*unpack_rows(words.dictionary, "<u4")).take(
            words.indices
        )
        text_offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets))
        if self._model.byte_ids is None:
            return self._fuse_unknown(
                ids_by_word.values.to_numpy(), text_offsets.to_numpy()
            )
        return pa.ListArray.from_arrays(text_offsets, ids_by_word.values)

    def _encode_words(self, code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lengths = np.diff(offsets)
        ids_by_end = np.full(len(code_points), -1, np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            if length > MAX_BATCHED_WORD_LENGTH:
                for start in starts:
                    word = slice(start, start + length)
                    ids_by_end[word] = self._encode_alone(code_points[word])
                continue
            for batch_starts in np.array_split(
                starts, -(-len(starts) * length // _MATRIX_CELLS)
            ):
                positions = batch_starts + np.arange(length)[:, None]
                ids_by_end[positions] = self._viterbi(code_points[positions])
        return self._list_ids(code_points, offsets, ids_by_end)

    def _viterbi(self, code_points: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character, or -1. Each column is one word."""
        model = self._model
        length, num_words = code_points.shape
        word_idx = np.arange(num_words)
        hashes = np.zeros((length, num_words), np.uint64)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), model.unknown_id)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            hashes[starts] = (
                hashes[starts] + (code_points[end - 1] + np.uint64(1))
            ) * GOLDEN_RATIO_64
            pieces = self._piece_ids(hashes[starts])
            pieces[-1, pieces[-1] < 0] = model.unknown_id
            if model.merges is not None:
                hits = np.flatnonzero(pieces >= 0)
                allowed = self._may_follow(
                    backpointers[starts].take(hits), pieces.take(hits)
                )
                pieces.put(hits[~allowed], -1)
            path_scores = best_scores[starts] + model.scores[pieces]
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )

        positions = np.full(num_words, length)
        for end in range(length, 0, -1):
            on_path = positions == end
            positions -= on_path * model.widths[backpointers[end]]
            backpointers[end, ~on_path] = -1
        return backpointers[1:]

    def _piece_ids(self, hashes: np.ndarray) -> np.ndarray:
        return self._model.key_ids[self._keys.find(hashes)]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * len(self._model.widths) + right
        slots = pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(
            64 - _PAIR_CACHE_BITS
        )
        entries = self._verdicts[slots.view(np.int64)]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
            left[misses], right[misses]
        )
        self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that both pieces are built before any merge spans them. Ties go to the leftmost merge."""
        steps = self._model.merges
        is_separate = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = steps.first_state[left]
        right = steps.first_state[right]
        while len(pair_idx):
            cross_keys = (
                steps.tail_key[left] * steps.head_scale[right] + steps.head_key[right]
            )
            cross_score = self._model.scores[self._piece_ids(cross_keys)]
            left_score = steps.next_score[left]
            right_score = steps.next_score[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[pair_idx[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_separate

    def _encode_alone(self, code_points: np.ndarray) -> np.ndarray:
        encoded = self._scalar_encoder.encode_as_offset_mapping(
            code_points.tobytes().decode("utf-32-le")
        )
        ids = np.array(encoded["ids"])
        spans = np.array(encoded["offsets"])
        if self._model.byte_ids is not None:
            ids[np.isin(ids, self._model.byte_ids)] = self._model.unknown_id
        is_nonempty = spans[:, 1] > spans[:, 0]
        ids_by_end = np.full(len(code_points), -1)
        ids_by_end[spans[is_nonempty, 1] - 1] = ids[is_nonempty]
        return ids_by_end

    def _list_ids(
        self, code_points: np.ndarray, offsets: np.ndarray, ids_by_end: np.ndarray
    ) -> pa.Array:
        """Return each word's ids, using byte fallback for unknown characters if the model has it."""
        model = self._model
        counts = (ids_by_end >= 0).astype(np.int64)
        if model.byte_ids is None:
            return _to_list_array(
                ids_by_end[ids_by_end >= 0], sizes_to_offsets(counts)[offsets]
            )
        is_unknown = ids_by_end == model.unknown_id
        counts[is_unknown] = np.searchsorted(
            _UTF8_WIDTH_BOUNDS, code_points[is_unknown], "right"
        )
        utf8 = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids_by_end, counts)
        ids[ids == model.unknown_id] = model.byte_ids[np.frombuffer(utf8, np.uint8)]
        return _to_list_array(ids, sizes_to_offsets(counts)[offsets])

    def _fuse_unknown(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each text's ids, collapsing consecutive unknown pieces into one."""
        is_unknown = np.append(ids == self._model.unknown_id, False)
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets] = True
        return _to_list_array(ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets])


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
