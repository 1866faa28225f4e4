"""Token ids of texts from tokenizer files, inside Spark tasks."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import sentencepiece
import tiktoken

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteBpe:
    """Encoder and decoder of one byte-level BPE vocabulary.

    The file's merges are ordered as its ids, so the vocabulary itself ranks
    them.  Special tokens found in a text get their own id, as the file asks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = _byte_symbols()
        ranks = {
            bytes(symbols[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self._bpe = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special
        )
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.bytes_of.update({i: s.encode() for s, i in self.special.items()})

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as an array of unsigned 32-bit integers."""
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def decode_bytes(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids) -> str:
        """Text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


class OrdinaryBpe(ByteBpe):
    """The same vocabulary, reading special tokens' strings as ordinary text."""

    def encode(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, disallowed_special=())


class Pieces:
    """A sentencepiece vocabulary with the bytes that each of its pieces stands for."""

    def __init__(self, path: str):
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        self.bytes_of = [
            bytes([int(name[3:-1], 16)]) if self._pieces.is_byte(i) else name.replace("\u2581", " ").encode() for i, name in enumerate(names)
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._pieces.encode(text), np.uint32)


@functools.lru_cache(maxsize=2)
def load_ordinary(folder: str | None = None) -> OrdinaryBpe:
    return OrdinaryBpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@functools.lru_cache(maxsize=2)
def load_pieces(folder: str | None = None) -> Pieces:
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE))


@functools.lru_cache(maxsize=2)
def load(folder: str | None = None) -> ByteBpe:
    """The encoder of a tokenizer folder (default: TOKENIZER_DIR of this process), once per process."""
    return ByteBpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _byte_symbols() -> dict[str, int]:
    """Printable stand-in of every byte in the file: itself if printable Latin-1, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
