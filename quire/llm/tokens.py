"""Fast byte-level BPE tokenizing of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable, Iterable, Iterator

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CACHED_UNITS = 400_000


def read_ranks(path: str) -> bytes:
    """The vocabulary file; its bytes go to the tasks, which may not see the path."""
    with open(path, "rb") as f:
        return f.read()


def bpe_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit numbers.

    ``END_OF_TEXT`` in a text becomes the id after the last rank. Texts are
    cut at single spaces, where no token can cross, and each distinct part is
    encoded once while it is remembered.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = array("I", [len(merges)]).tobytes()
    encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})

    def encoded(text: str) -> bytes:
        return array("I", encoding.encode_ordinary(text)).tobytes()

    class Units(dict):
        def __missing__(self, unit: str) -> bytes | None:
            if len(self) >= CACHED_UNITS:
                self.clear()
            alone = not unit or unit[0].isspace() or unit[-1].isspace()
            self[unit] = ids = None if alone else encoded(" " + unit)
            return ids

    units = Units()

    def part(text: str) -> bytes:
        first, *rest = text.split(" ")
        ids = list(map(units.__getitem__, rest))
        if None in ids or first[-1:].isspace() or (rest and not first):
            return encoded(text)
        return encoded(first) + b"".join(ids)

    return lambda text: special.join(map(part, text.split(END_OF_TEXT)))


def read_pieces(path: str) -> dict[str, int]:
    """The text pieces of a sentencepiece vocabulary, each with its rank; ``▁`` begins a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    other = (model.IsControl, model.IsUnknown, model.IsByte, model.IsUnused)
    kept = [i for i in range(model.GetPieceSize()) if not any(test(i) for test in other)]
    return {model.IdToPiece(i): rank for rank, i in enumerate(kept)}


def zipf_scores(pieces: dict[str, int]) -> dict[str, float]:
    """Log probabilities of the pieces if their frequencies fall as their ranks rise."""
    total = sum(1 / (rank + 2) for rank in pieces.values())
    return {piece: -math.log((rank + 2) * total) for piece, rank in pieces.items()}


def shared_prefixes(words: Iterable[str]) -> Iterator[tuple[str, int]]:
    """The distinct words in the depth-first order of their trie, with the depth from which their nodes are new."""
    before = ""
    for word in sorted(set(words)):
        depth = 0
        for a, b in zip(before, word):
            if a != b:
                break
            depth += 1
        yield word, depth
        before = word
