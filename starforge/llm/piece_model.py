"""Load a SentencePiece model file into the arrays used by batched Viterbi search."""

from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starforge.llm.hashing import GOLDEN_RATIO_64, to_code_points

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_PAIR_BITS = 20
_HASH_MODULUS = 1 << 64


class MergeSteps(NamedTuple):
    """The BPE merge sequence that builds each piece from its characters, one row per state.

    A piece's states are stored consecutively from ``first_state[id]``. Each state holds the score
    of the next merge (``-inf`` once fully merged) and the hash keys of its first and last symbols.
    """

    first_state: np.ndarray
    next_score: np.ndarray
    head_key: np.ndarray
    head_scale: np.ndarray
    tail_key: np.ndarray


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary that is sent to every task. The model file bounds its size.

    ``keys`` holds the sorted piece hashes and ``key_ids`` the corresponding ids. ``scores``,
    ``widths`` and ``surfaces`` are indexed by id. ``key_ids`` and ``scores`` end with a sentinel
    entry, so that index -1 means "no piece".
    """

    serialized: bytes
    serialized_without_normalizer: bytes
    keys: np.ndarray
    key_ids: np.ndarray
    scores: np.ndarray
    widths: np.ndarray
    surfaces: pa.Array
    bridged_pairs: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    adds_space: bool
    merges: MergeSteps | None


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE ``.model`` file. Only the calling process needs access to the path."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model.")
    if trainer_spec.treat_whitespace_as_suffix or any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, or spaces as suffixes."
        )

    ids = {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)}
    piece_scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == piece_types.NORMAL
    }
    bridged_pairs = _build_bridged_pairs(list(piece_scores))
    merges = None
    if trainer_spec.model_type == TrainerSpec.BPE:
        if not set("".join(piece_scores)) <= piece_scores.keys():
            raise ValueError(
                f"{path} merges characters that are not pieces themselves."
            )
        merges, piece_scores = _build_merge_steps(list(ids), piece_scores)

    unknown_id = next(
        ids[piece.piece] for piece in proto.pieces if piece.type == piece_types.UNKNOWN
    )
    scores = np.array([*(piece.score for piece in proto.pieces), -np.inf])
    scores[unknown_id] = min(piece_scores.values()) - _UNKNOWN_PENALTY
    keys, key_ids = zip(
        *sorted((_polynomial_hash(text), ids[text]) for text in piece_scores),
        strict=True,
    )
    byte_ids = (
        [ids[f"<0x{byte:02X}>"] for byte in range(256)]
        if trainer_spec.byte_fallback
        else None
    )
    adds_space = proto.normalizer_spec.add_dummy_prefix
    proto.normalizer_spec.Clear()
    proto.normalizer_spec.add_dummy_prefix = (
        proto.normalizer_spec.remove_extra_whitespaces
    ) = False
    return PieceModel(
        serialized=serialized,
        serialized_without_normalizer=proto.SerializeToString(),
        keys=np.array(keys, np.uint64),
        key_ids=np.array([*key_ids, -1]),
        scores=scores,
        widths=np.array([len(text) if text in piece_scores else 1 for text in ids]),
        surfaces=pa.array(
            [_surface_form(piece, trainer_spec) for piece in proto.pieces],
            pa.large_binary(),
        ),
        bridged_pairs=bridged_pairs,
        unknown_id=unknown_id,
        byte_ids=byte_ids and np.array(byte_ids),
        adds_space=adds_space,
        merges=merges,
    )


def hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to an index into ``bridged_pairs``."""
    pairs = code_points[:-1] * np.uint32(0x110000 + 1) + code_points[1:]
    return (pairs * np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))) >> np.uint32(
        32 - _PAIR_BITS
    )


def _build_bridged_pairs(pieces: Sequence[str]) -> np.ndarray:
    """Build a bitmap of the character bigrams within pieces. No piece can span an unmarked bigram."""
    code_points, offsets = to_code_points(pieces)
    bitmap = np.zeros(1 << _PAIR_BITS, bool)
    bitmap[np.delete(hash_char_pairs(code_points), offsets[1:-1] - 1)] = True
    return bitmap


def _polynomial_hash(text: str) -> int:
    """Hash text so that ``h(a + b) == h(a) * GOLDEN_RATIO_64 ** len(b) + h(b)``, modulo 2 ** 64."""
    key, base = 0, int(GOLDEN_RATIO_64)
    for character in text:
        key = (key + ord(character) + 1) * base % _HASH_MODULUS
    return key


def _build_merge_steps(
    pieces: Sequence[str], scores: Mapping[str, float]
) -> tuple[MergeSteps, dict[str, float]]:
    """Simulate the BPE merges within each piece. Return the steps and the reachable pieces' scores."""
    keys = {text: _polynomial_hash(text) for text in scores}
    scales = [
        pow(int(GOLDEN_RATIO_64), width, _HASH_MODULUS)
        for width in range(max(map(len, scores)) + 1)
    ]
    first_state = []
    next_score = []
    boundary_keys = []
    reachable = {}
    for piece in pieces:
        first_state.append(len(next_score))
        if piece not in scores:
            # Sentinel state for an unknown character or the start of a word, which never merge.
            next_score.append(-np.inf)
            boundary_keys.append((1, 1, 1 << 63))
            continue
        symbols = list(piece)
        while True:
            merge_scores = [
                scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            next_score.append(max(merge_scores, default=-np.inf))
            boundary_keys.append(
                (keys[symbols[0]], scales[len(symbols[0])], keys[symbols[-1]])
            )
            if next_score[-1] == -np.inf:
                break
            merge_idx = merge_scores.index(next_score[-1])
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        if len(symbols) == 1:
            reachable[piece] = scores[piece]
    columns = np.array(boundary_keys, np.uint64).T.copy()
    return MergeSteps(np.array(first_state), np.array(next_score), *columns), reachable


def _surface_form(piece, trainer_spec) -> bytes:
    """Return the bytes that a piece decodes to."""
    match piece.type:
        case piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        case piece.UNKNOWN:
            return trainer_spec.unk_surface.encode()
        case piece.CONTROL:
            return b""
    return piece.piece.replace(_SPACE_MARK, " ").encode()
