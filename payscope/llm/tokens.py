"""Token ids of whole texts, encoding each distinct word once per task.

The word-level vocabulary drops white space and never merges across it, so a
text's ids are the ids of its space-separated words one after another. Texts
that contain a special token, such as an end mark, are encoded as a whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np

from payscope.llm.common import ASCII_LOWER

#: Words remembered by a worker process before it starts afresh (about 200 bytes each).
REMEMBERED_WORDS = 800_000
#: Marks at the end of a word that the vocabulary encodes apart from the letters before them.
MARKS = b".,!?;:#*$%&|"
LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")


@functools.cache
def encoder(tokenizer_path: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from texts (UTF-8) to their ids as little-endian 32-bit bytes.

    There is one per worker process, so what a task has encoded helps the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
    known: dict[bytes, bytes] = {}

    ends = np.zeros(tokenizer.get_vocab_size() + 1, bool)  # ids that close a word
    for token, code in tokenizer.get_vocab().items():
        ends[code] = token.endswith("</w>")

    def learn(words: list[bytes]) -> None:
        plain, other = [], []
        for word in words:
            text = word.decode()
            (plain if text.isalpha() and text.lower().isalpha() else other).append(word)
        # Words of plain letters are encoded many at a time and cut where a word ends.
        groups = [plain[at:at + 50] for at in range(0, len(plain), 50)]
        for group, code in zip(groups, tokenizer.encode_batch_fast(
                [b" ".join(g).decode() for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(code.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * np.flatnonzero(ends[ids]) + 4).tolist(), strict=True):
                known[word] = data[start:end]
                start = end
        for word, code in zip(other, tokenizer.encode_batch_fast(
                [w.decode() for w in other], add_special_tokens=False), strict=True):
            known[word] = np.array(code.ids, "<u4").tobytes()

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        lower = [text.translate(ASCII_LOWER) for text in texts]
        words = [text.split() for text in lower]
        codes = [list(map(known.get, ws)) for ws in words]
        missing = {w for ws, cs in zip(words, codes, strict=True) if None in cs
                   for w, c in zip(ws, cs, strict=True) if c is None}
        split, new = {}, set()
        for word in missing:
            core = word.rstrip(MARKS)
            if core and len(core) < len(word) and core[-1] in LETTERS:
                split[word] = core, word[len(core):]
                new.update(split[word])
            else:
                new.add(word)
        learn([w for w in new if w not in known])
        for word, (core, marks) in split.items():
            known[word] = known[core] + known[marks]
        ids = [b"".join([known[w] if c is None else c for w, c in zip(ws, cs, strict=True)]
                        if None in cs else cs) for ws, cs in zip(words, codes, strict=True)]
        for i, text in enumerate(lower):
            if any(mark in text for mark in special):
                ids[i] = np.array(tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    return encode
