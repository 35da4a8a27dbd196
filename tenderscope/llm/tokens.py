"""Token ids of whole texts, with the words' ids remembered."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

# Runs of letters and other words whose ids a task remembers, and the longest worth remembering.
REMEMBERED_PARTS = 600_000
REMEMBERED_BYTES = 64
# Bytes of text whose words are encoded together.
TEXT_BYTES = 4 << 20
# Latin letters, each of which lower-cases to one letter, and marks that may follow them and never join their tokens.
LATIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[,.;:!?$%&*#]*)$"
NOTHING = pa.scalar(b"", pa.large_binary())


class WordEncoder:
    """Encodes texts word by word, for lower-casing vocabularies that drop white space.

    White space never joins a token in such a vocabulary, so a text's ids are
    its words' ids in a row, and a frequent word is encoded once per task. A
    Latin word is looked up without its capitals and the marks after it; any
    other goes through the whole tokenizer. Python sees only the different
    words of some texts; Arrow splits the texts and puts the ids together.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {code: byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x250)}
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or b"")
            size += len(waiting[-1])
            if size >= TEXT_BYTES:
                yield from self._encode_texts(waiting)
                waiting, size = [], 0
        yield from self._encode_texts(waiting)

    def forget(self) -> None:
        """Drop the remembered words, so that an idle worker holds little memory."""
        self.known, self.older = {}, {}

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        """Split some texts into words, encode each different word once and put the ids back in order."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        words = split.flatten().view(pa.large_binary()).dictionary_encode()
        ids = self._encode_words(words.dictionary)
        lists = pa.ListArray.from_arrays(split.offsets, ids.take(words.indices))
        return pc.binary_join(lists, NOTHING).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of different words, in their order."""
        latin = pc.extract_regex(words.view(pa.large_string()), LATIN_WORD)
        letters = pc.utf8_lower(pc.struct_field(latin, "letters"))
        marks = pc.struct_field(latin, "marks")
        ids = pc.binary_join_element_wise(
            self._remembered(letters, self._tokenize_letters), self._remembered(marks, self._tokenize), NOTHING
        )
        others = words.filter(latin.is_null())
        return pc.replace_with_mask(ids, latin.is_null(), self._remembered(others, self._tokenize))

    def _remembered(self, parts: pa.Array, tokenize: Callable[[list[bytes]], Iterable[bytes]]) -> pa.Array:
        """The ids of words or their parts, null for null; those not met for long are forgotten."""
        if len(self.known) > REMEMBERED_PARTS // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        coded = parts.view(pa.large_binary()).dictionary_encode()
        texts = coded.dictionary.to_pylist()
        ids = [known.get(text) for text in texts]
        missing = [place for place, found in enumerate(ids) if found is None]
        new = []
        for place in missing:
            ids[place] = older.get(texts[place])
            if ids[place] is None:
                new.append(place)
        for place, found in zip(new, tokenize([texts[place] for place in new]), strict=True):
            ids[place] = found
        known.update((texts[place], ids[place]) for place in missing if len(texts[place]) <= REMEMBERED_BYTES)
        return pa.array(ids, pa.large_binary()).take(coded.indices)

    def _tokenize(self, words: list[bytes]) -> Iterator[bytes]:
        texts = [word.decode("utf-8", "replace") for word in words]
        for tokens in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", tokens.ids).tobytes()

    def _tokenize_letters(self, words: list[bytes]) -> Iterator[bytes]:
        """As :meth:`_tokenize`, for lower-case Latin letters: these need no more than their byte symbols."""
        for word in words:
            symbols = word.decode()
            if not symbols.isascii():
                symbols = symbols.translate(self.symbols)
            yield array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return WordEncoder(path)
