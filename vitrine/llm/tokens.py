"""Token ids of texts for a byte-level BPE vocabulary, looked up word by word.

Such a vocabulary never merges across the border between a character and the
white space after it, so a text's ids are the ids of its words (each with the
white space before it) in order. Frequent words are encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
import struct

#: White space as the vocabulary's split pattern sees it.
SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Words kept per Python worker; later new words are encoded at each occurrence.
CACHE_WORDS = 1_000_000


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself if
    printable in Latin-1, else one of the characters from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class _Irregular(Exception):
    """A run of white space that single words do not show."""


class Encoder(dict):
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    The mapping itself holds the ids of words that follow one space (key: the
    word) or one line break (key: the break and the word). The name of a special
    token inside a text becomes that token, as the tokenizer does by default.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self._added = [token["content"] for token in settings.get("added_tokens") or ()]
        model = settings["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        # The words that get here are rare ones, for which the model's own cache only costs time.
        self._word_ids = BPE(vocab=model["vocab"], merges=merges, cache_capacity=0).tokenize
        self._characters = _byte_characters()

    def _encode(self, text: str) -> bytes:
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            ids = [t.id for t in self._word_ids(text.encode().decode("latin-1").translate(self._characters))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        core = word[1:] if word[:1] == "\n" else word
        if word != "\n" and (not core or core[0].isspace() or core[-1].isspace()):
            raise _Irregular
        if word[-1] in ".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self._encode(word[-1])
        elif len(word) > 1 and word[0] == "\n":
            ids = self._encode("\n") + self._encode(core)
        else:
            ids = self._encode(word if word == "\n" else f" {word}")
        if len(self) < CACHE_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if any(name in text for name in self._added):
            return self._encode(text)
        if not (text[0].isspace() or text[-1].isspace() or "\n\n\n" in text or "\n\n " in text):
            first, *words = text.replace("\n", " \n").split(" ")
            try:
                return self._encode(first) + b"".join(map(self.__getitem__, words))
            except _Irregular:
                pass
        return b"".join(map(self._encode, CHUNK.findall(text)))


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a vocabulary, kept between tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = Encoder(tokenizer_json)
    return _encoders[tokenizer_json]
