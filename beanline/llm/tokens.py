"""Token ids of whole texts with a tokenizer file, fast enough for large collections.

A tokenizer that cuts its input at white space and into runs of letters, digits or other signs gives
such a piece the same ids wherever it stands. For a file of this layout each distinct piece is
encoded once per Python worker and looked up afterwards, however the words around it are capitalised
and punctuated; any other file encodes whole texts.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import json
import os
import re

from tokenizers import Tokenizer

# Pieces kept per worker. The limit only bounds memory: a piece beyond it is encoded each time.
REMEMBERED_PIECES = 1 << 17
LONGEST_REMEMBERED = 64

# The split pattern of tokenizer files whose pieces can be encoded one by one.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMAL = ["NFC", "Replace", "Lowercase"]
# The same split for lower-case text of ASCII and the Latin letters from U+00C0 to U+00FF, whose
# normal form is the character itself.
_PIECE = r"[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\sa-z0-9ß-öø-ÿ]+"
_PIECES = re.compile(_PIECE)
_PLAIN = re.compile(r"[\t-\r -~\x85\xa0À-ÿ]*+")
# In a text with other characters, the words that hold one stay whole.
_MIXED = re.compile(rf"(?<!\S)[!-~À-ÿ]*+[^\s!-~À-ÿ]\S*+|(?i:{_PIECE})")
# Characters at which Python splits words and the tokenizer does not.
_NO_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> str:
    """Character of each byte: byte-level vocabularies write printable bytes as themselves, the
    others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = itertools.count(256)
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


class _Remembered(dict):
    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        ids = self.encode(key)
        if len(self) < REMEMBERED_PIECES and len(key) <= LONGEST_REMEMBERED:
            self[key] = ids
        return ids


class Encoder:
    """``encoder(text)`` is the text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.by_piece = self._cuts_into_pieces(json.loads(self.tokenizer.to_str()))
        # Texts holding one of these are encoded whole.
        self.whole_only = [*_NO_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.bytes = _byte_characters()
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        self.pieces = _Remembered(self._piece)

    def _cuts_into_pieces(self, spec: dict) -> bool:
        normal = (spec.get("normalizer") or {}).get("normalizers", [])
        split, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        return ([n["type"] for n in normal] == _NORMAL and normal[1]["pattern"] == {"Regex": r"\s+"}
                and split.get("pattern") == {"Regex": _SPLIT}
                and [(r["type"], r["add_prefix_space"], r["use_regex"]) for r in rest] == [("ByteLevel", False, False)])

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.tokenizer.encode(text, add_special_tokens=False).ids))

    def _piece(self, piece: str) -> bytes:
        if not _PLAIN.fullmatch(piece):
            return self._whole(piece)
        shown, packed = piece.lower(), self.packed
        if not shown.isascii():
            shown = codecs.charmap_decode(shown.encode(), "strict", self.bytes)[0]
        return b"".join([packed[t.id] for t in self.model.tokenize(shown)])

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_piece or any(c in text for c in self.whole_only):
            return self._whole(text)
        pieces = _PIECES.findall(text.lower()) if _PLAIN.fullmatch(text) else _MIXED.findall(text)
        return b"".join(map(self.pieces.__getitem__, pieces))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file; a Python worker keeps it from task to task."""
    return Encoder(path)
