"""Byte-level BPE vocabularies with vectorised encoding and decoding."""

import base64
import heapq
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    batch_slices,
    concat_ranges,
)
from barcast.llm.pre_tokens import (
    SPLIT_PATTERN,
    Splitter,
    in_tiktoken_class,
    in_tokenizers_class,
    build_splitter,
)

_NO_MERGE = np.iinfo(np.int32).max
_MAX_BULK_LENGTH = 96
_BULK_BYTES = 1 << 16


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules, loaded on the driver and shipped to the executors.

    ``pairs`` holds ``left << 32 | right`` for each mergeable id pair. ``ranks`` and ``results`` are aligned with it and
    end with a sentinel for all other pairs. If ``takes_wholes`` is set, pre-tokens found in the vocabulary skip merging.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray
    takes_wholes: bool
    split: Splitter

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Two tokens merge if their concatenation is also a token, lowest id first."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        token_to_id = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        merges = [
            (token_to_id[token[:pos]], token_to_id[token[pos:]], rank, rank)
            for token, rank in token_to_id.items()
            for pos in range(1, len(token))
            if token[:pos] in token_to_id and token[pos:] in token_to_id
        ]
        return cls._build(
            token_to_id,
            merges,
            build_splitter(pattern, in_tiktoken_class),
            takes_wholes=True,
        )

    @classmethod
    def from_tokenizer_json(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE file in ``tokenizers`` format. Special tokens are treated as ordinary text."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(merge_pairs)
        ]
        # This format encodes non-printable bytes as code points starting at U+0100.
        unicode_to_byte = dict(
            enumerate(
                (
                    byte
                    for byte in range(256)
                    if byte == 32 or not chr(byte).isprintable()
                ),
                256,
            )
        )
        token_to_id = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        return cls._build(
            token_to_id,
            merges,
            build_splitter(SPLIT_PATTERN, in_tokenizers_class),
            takes_wholes=False,
        )

    @classmethod
    def _build(
        cls,
        token_to_id: dict[bytes, int],
        merges: list[tuple],
        splitter: Splitter,
        takes_wholes: bool,
    ) -> "Vocabulary":
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        left, right, ranks, results = np.array(merges, np.int64).reshape(-1, 4).T
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([token_to_id[bytes([byte])] for byte in range(256)]),
            pairs=pd.Index(left << 32 | right),
            ranks=np.append(ranks, _NO_MERGE),
            results=np.append(results, -1),
            takes_wholes=takes_wholes,
            split=splitter,
        )

    def pre_tokens(self, texts: pa.Array) -> pa.Array:
        """Split each text into a list of pre-tokens, as bytes."""
        (data, bounds), pre_token_bounds = flatten_bytes(texts), self.split(texts)
        return to_list_array(
            to_binary_array(data, pre_token_bounds),
            np.searchsorted(pre_token_bounds, bounds),
        )

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each list of pre-tokens as a list of token ids. Each distinct pre-token is encoded only once."""
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        ids, bounds = flatten_lists(
            self._encode_each(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(
            ids, bounds[sizes_to_bounds(pre_tokens.value_lengths().to_numpy())]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, bounds = flatten_bytes(
            self.tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens))))
        )
        return to_binary_array(
            data,
            bounds[sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())],
        )

    def _encode_each(self, pre_tokens: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(pre_tokens)
        # Merge in place: each pre-token's ids are compacted to the start of its original byte range.
        ids = self.byte_ids[data]
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        if self.takes_wholes:
            vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(-1).to_numpy()
            ids[starts[vocab_ids >= 0]], sizes[vocab_ids >= 0] = (
                vocab_ids[vocab_ids >= 0],
                1,
            )
        short_idx = np.flatnonzero((sizes > 1) & (sizes <= _MAX_BULK_LENGTH))
        for i in np.flatnonzero(sizes > _MAX_BULK_LENGTH):
            merged = self._merge_long(ids[starts[i] : starts[i] + sizes[i]])
            ids[starts[i] : starts[i] + len(merged)], sizes[i] = merged, len(merged)
        for batch in batch_slices(sizes[short_idx], _BULK_BYTES):
            self._merge_in_bulk(ids, starts, sizes, short_idx[batch])
        return to_list_array(
            ids[concat_ranges(starts, sizes)].astype(np.int32), sizes_to_bounds(sizes)
        )

    def _merge_in_bulk(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        active_idx: np.ndarray,
    ) -> None:
        """Merge pre-tokens in place. Each round applies the leftmost lowest-rank merge to every unfinished one."""
        active_sizes = sizes[active_idx]
        tokens = ids[concat_ranges(starts[active_idx], active_sizes)]
        merge_idx = np.append(self._find_merges(tokens[:-1], tokens[1:]), -1)
        while len(active_idx):
            bounds = sizes_to_bounds(active_sizes)
            merge_idx[bounds[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self.ranks[merge_idx] << 32 | np.arange(len(tokens)), bounds[:-1]
            )
            done = best_merges >> 32 == _NO_MERGE
            drop_mask = np.repeat(done, active_sizes)
            (
                ids[concat_ranges(starts[active_idx[done]], active_sizes[done])],
                sizes[active_idx[done]],
            ) = (tokens[drop_mask], active_sizes[done])

            merge_pos = best_merges[~done] & 0xFFFFFFFF
            tokens[merge_pos], drop_mask[merge_pos + 1] = (
                self.results[merge_idx[merge_pos]],
                True,
            )
            keep_idx = np.flatnonzero(~drop_mask)
            active_idx = active_idx[~done]
            active_sizes = active_sizes[~done] - 1
            tokens = tokens[keep_idx]
            merge_idx = merge_idx[keep_idx]
            merge_pos += sizes_to_bounds(active_sizes)[:-1] - bounds[:-1][~done]
            changed_pos = np.concatenate([merge_pos - 1, merge_pos])
            merge_idx[changed_pos] = self._find_merges(
                tokens[changed_pos], tokens.take(changed_pos + 1, mode="clip")
            )

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge a long pre-token using a heap, since one round per merge would be quadratic in its length."""
        tokens, end = ids.tolist(), len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        merge_idx = [*self._find_merges(ids[:-1], ids[1:]).tolist(), -1]
        heap = sorted(
            int(self.ranks[idx]) << 32 | pos
            for pos, idx in enumerate(merge_idx)
            if idx >= 0
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if self.ranks[merge_idx[pos]] != rank:
                continue
            tokens[pos], removed_pos = int(self.results[merge_idx[pos]]), next_pos[pos]
            (
                tokens[removed_pos],
                merge_idx[removed_pos],
                next_pos[pos],
                prev_pos[next_pos[removed_pos]],
            ) = (-1, -1, next_pos[removed_pos], pos)
            for left in {prev_pos[pos], pos} - {-1}:
                pair = (
                    tokens[left] << 32 | tokens[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                merge_idx[left] = self.pairs.get_loc(pair) if pair in self.pairs else -1
                if merge_idx[left] >= 0:
                    heapq.heappush(heap, int(self.ranks[merge_idx[left]]) << 32 | left)
        return [token for token in tokens if token >= 0]

    def _find_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)
