"""Content-defined chunking of text into overlapping phrases.

Each sliding window has an anchor (its minimizer): the minimum hash of the shorter substrings it contains (winnowing;
Schleimer, Wilkerson and Aiken, SIGMOD 2003). A phrase is a run of consecutive windows with the same anchor. Each window
belongs to exactly one phrase, and identical windows have the same anchor regardless of their position in the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MIN_ANCHOR_BYTES = 8

_PHRASE_FIELDS = ("start", "windows", "anchor", "sightings")
_POSITION_BITS = 20
_WINDOWS_PER_CHUNK = 15_000
_PERIODIC_WINDOWS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_phrases(data: Column, window_size: int, anchor_bytes: int) -> Column:
    """Split a binary column into an array of phrase structs.

    Each struct holds the first window's offset (`start`), the window count (`windows`), the `anchor` hash and the
    anchor's occurrence count (`sightings`), which exceeds 1 only in periodic text.
    """

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: long' for name in _PHRASE_FIELDS)}>>"
    )
    def phrases_udf(texts: pa.Array) -> pa.Array:
        offsets, columns = split_into_phrases(
            texts.to_pylist(), window_size, anchor_bytes
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            pa.StructArray.from_arrays(columns, _PHRASE_FIELDS),
        )

    return phrases_udf(data)


def split_into_phrases(
    texts: list[bytes], window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return per-text list offsets and one array per phrase field. Texts shorter than a window have no phrases.

    The texts are concatenated and split together, then windows that cross a text boundary are dropped. The other
    texts in the batch can affect where a run of windows with the same anchor is split, but never a window's anchor.
    """
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    chunks = [
        _split_chunk(
            data[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1],
            offset,
            window_size,
            anchor_bytes,
        )
        for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK)
    ]
    starts, anchors, anchor_counts = np.concatenate(
        [np.empty((3, 0), np.int64), *chunks], axis=1
    )
    start_limits = np.append(
        np.maximum(text_offsets[1:] - window_size + 1, text_offsets[:-1]), 0
    )
    boundaries = np.sort(np.concatenate([starts, text_offsets, start_limits]))
    text_ids = np.searchsorted(text_offsets, boundaries, "right") - 1
    valid_indices = np.flatnonzero(
        (boundaries < start_limits[text_ids])[:-1] & (boundaries[:-1] < boundaries[1:])
    )
    valid_starts = boundaries[valid_indices]
    text_ids = text_ids[valid_indices]
    phrase_ids = np.searchsorted(starts, valid_starts, "right") - 1
    columns = [
        valid_starts - text_offsets[text_ids],
        boundaries[valid_indices + 1] - valid_starts,
        anchors[phrase_ids],
        anchor_counts[phrase_ids],
    ]
    return np.searchsorted(text_ids, np.arange(len(text_offsets))), columns


def view_as_uint64_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _split_chunk(
    data: bytes, offset: int, window_size: int, anchor_bytes: int
) -> np.ndarray:
    """Return the start, anchor and anchor count of each phrase in a chunk small enough to fit in the CPU cache."""
    hashes = view_as_uint64_windows(data)
    for step in _doubling_steps(MIN_ANCHOR_BYTES, anchor_bytes):
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
    hashes = _mix_hash(hashes)

    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window_size - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = np.flatnonzero(_flag_changes(minimizers))
    anchors = hashes[minimizers[starts] & ((1 << _POSITION_BITS) - 1)].view(np.int64)

    # In periodic text the anchor changes position but not value. Merge these runs into phrases of bounded length.
    is_start = _flag_changes(anchors)
    if not is_start.all():
        is_start |= _flag_changes(
            (starts - np.maximum.accumulate(starts * is_start)) // _PERIODIC_WINDOWS
        )
    return np.array(
        [
            offset + starts[is_start],
            anchors[is_start],
            np.diff(np.flatnonzero(is_start), append=len(is_start)),
        ]
    )


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from `width` to `target_width`, at most doubling it per step."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    return mixed


def _flag_changes(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed
