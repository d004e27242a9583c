"""Encode text as little-endian uint32 token ids using a ``tokenizers`` file."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 48
# Detects tokenizers that preserve case or whitespace, or merge words with trailing punctuation.
_PROBE_TEXT = (
    " One  Word,\tand\nthe NEXT.\r\n\vIt's\fÉté, 3.14 (or so)... Yes. ".encode()
)


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def load_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Return an encoder from UTF-8 text to ids, without added special tokens, truncation or padding.

    If the tokenizer lowercases and encodes words independently, word ids are cached per process,
    which is several times faster. Otherwise each text is encoded in full.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_cache = _WordIdCache(tokenizer)
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = b" ".join([_PROBE_TEXT, *added_tokens])
    can_cache_words = word_cache.by_word(probe) == word_cache.whole(probe)
    return word_cache.by_word if can_cache_words else word_cache.whole


class _WordIdCache(dict):
    """Bounded cache of packed token ids, keyed by word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize_letters = tokenizer.model.tokenize

    def whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = pack_ids(
                [token.id for token in self._tokenize_letters(word.lower().decode())]
            )
        elif word[-1] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
