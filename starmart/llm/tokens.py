"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os

import numpy as np

#: Words that a process remembers before it starts anew, and the longest of them.
_WORDS, _LONGEST = 400_000, 64

#: A word of Latin letters with or without symbols behind it.  Such symbols are tokens of their own,
#: capitals count as small letters, and no accent can join the two parts.
_SYMBOLS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"

_encoders: dict[str, WordEncoder] = {}


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encode texts with a vocabulary that never joins words across a space.

    Ids come as little-endian 32-bit numbers.  Only blanks and line feeds cut a
    text here; whatever lies between is left to the tokenizer.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._known: dict[str, bytes] = {"": b""}
        self._letters: dict[str, bytes] = {"": b""}
        self._symbols: dict[str, bytes] = {"": b""}
        self._last = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._last[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        known = self._known
        if len(known) > _WORDS:
            self._known = known = {"": b""}
        if len(self._letters) > _WORDS:
            self._letters = {"": b""}
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split) - known.keys())
        heads, others = [], []
        for word in new:
            head = word.rstrip(_SYMBOLS)
            # Latin letters up to U+00FF: no accent can join them to what follows.
            if head.isalpha() and (head.isascii() or max(head) <= "ÿ"):
                heads.append(head.lower())
            else:
                heads.append("")
                others.append(word)
        self._learn_letters(list(set(heads) - self._letters.keys()))
        self._learn(others, known)
        tails = [word[len(head):] for word, head in zip(new, heads, strict=True)]
        self._learn([t for t in set(tails) - self._symbols.keys() if not t.strip(_SYMBOLS)], self._symbols)
        letters, symbols = self._letters, self._symbols
        for word, head, tail in zip(new, heads, tails, strict=True):
            if head:
                known[word] = letters[head] + symbols[tail]
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        for word, head in zip(new, heads, strict=True):
            if len(word) > _LONGEST:
                del known[word]
                letters.pop(head, None)
        if len(symbols) > _WORDS // 10:
            self._symbols = {"": b""}
        letters[""] = b""
        return out

    def _learn(self, words: list[str], known: dict[str, bytes]) -> None:
        for word, found in zip(words, self._tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, dtype="<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters many at a time; the last token of each is marked as such."""
        for start in range(0, len(words), 256):
            part = words[start:start + 256]
            found = self._tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
            data = ids.tobytes()
            for word, at, end in zip(part, [0, *ends[:-1]], ends, strict=True):
                self._letters[word] = data[at:end]


def encoder(vocabulary: str) -> WordEncoder:
    """The process's encoder for a vocabulary, given as the file's content."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = WordEncoder(vocabulary)
    return _encoders[vocabulary]


def read_vocabulary(path: str | None) -> str:
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()
