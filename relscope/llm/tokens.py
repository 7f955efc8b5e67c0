"""Token ids of texts, encoded word by word with a memory of earlier words."""

from __future__ import annotations

import os
import re

import numpy as np

from relscope.llm.worker_memory import kept

#: Words whose ids a worker remembers; its memory is emptied when full.
REMEMBERED_WORDS = 1 << 20


#: Set between new words to encode many at once; a word has no white space.
_SEPARATOR = "\n \n"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    The tokenizer must also ignore case.  A text's ids are then those of its
    words in turn, and most words of a corpus have been seen before.  Only
    special tokens depend on case; a text is encoded in parts between them.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + ("|".join(map(re.escape, added)) or "(?!)") + ")")
        self.special_ids = {text: _packed([number]) for text, number in added.items()}
        # In lower case a word may look like a special token that it isn't.
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        self.words: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; none for a null text."""
        first, *rest = self.special.split(text or "")
        ids = self._encode_words(first)
        for special, part in zip(rest[::2], rest[1::2], strict=True):
            ids += self.special_ids[special] + self._encode_words(part)
        return ids

    def _encode_words(self, text: str) -> bytes:
        words = text.encode().lower().split()
        known = self.words
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list({word for word in words if word not in known})
            (encoded,) = self.tokenizer.encode_batch_fast([_SEPARATOR.join(map(bytes.decode, new))], add_special_tokens=False)
            ids, start = _packed(encoded.ids), 0
            ends = [i for i, number in enumerate(encoded.ids) if number == self.separator]
            for word, end in zip(new, [*ends, len(encoded.ids)], strict=True):
                known[word], start = ids[4 * start : 4 * end], end + 1
            return b"".join([known[word] for word in words])


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def word_encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file's content, kept between tasks."""
    return kept(WordEncoder, vocabulary)
