"""Token ids of whole texts with a word-level BPE tokenizer.

The tokenizer lower-cases and never joins characters across white space, so a
text's ids are the ids of its white-space separated words, one after another. Most words of a
corpus repeat: each distinct word is encoded once per task and looked up
afterwards, which is several times faster than encoding the running text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What the vocabulary's last piece of a word ends in.
WORD_END = "</w>"

# Where the tokenizer always splits: after letters, before a mark that can't open
# a contraction or end a special token. Setting such marks apart leaves fewer
# distinct words.
AFTER_LETTER = r"(\pL)([!-&(-/:-@\[-`{}~])"

# Distinct words a task remembers before it starts afresh (about 60 MB).
REMEMBERED_WORDS = 300_000

# Text handled at once inside a task, in bytes (a longer text is one step).
STEP_BYTES = 1 << 20


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read once by the caller and sent with tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def steps(texts: pa.Array, most: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (from, to) of ``texts`` holding about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield a, b
            # Arrow keeps freed memory otherwise, about 50 MB in each worker process.
            pa.default_memory_pool().release_unused()


class WordTokenizer:
    """Encodes columns of texts; a task makes one and drops it at its end."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Its own cache of words isn't needed beside ``known``, and isn't freed with it:
        # a worker process would grow by 3 MB with every task.
        self.tokenizer.model._resize_cache(0)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes_word[[k for w, k in vocabulary.items() if w.endswith(WORD_END)]] = True

    def _learn(self, words: list[str]) -> None:
        for word, made in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(made.ids, dtype="<u4").tobytes()

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters, many to a call: each ends in a word-end id.
        (Rare letters come apart in lower case; such a lot is encoded word by word.)"""
        runs = [" ".join(words[k : k + 64]) for k in range(0, len(words), 64)]
        made = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(m.ids for m in made), "<u4")
        ends = (np.flatnonzero(self.closes_word[ids]) + 1).tolist()
        if len(ends) != len(words):
            self._learn(words)
            return
        data = ids.tobytes()
        self.known.update(zip(words, (data[4 * a : 4 * b] for a, b in zip([0, *ends], ends))))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        new = [w for w in words if w not in known]
        self._learn_letters([w for w in new if w.isalpha()])
        self._learn([w for w in new if not w.isalpha()])
        return [known[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and each
        text's number of ids with it. A null text counts as empty."""
        texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), AFTER_LETTER, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        per_text = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        distinct.append(np.array([end_id], dtype="<u4").tobytes())
        flat = np.frombuffer(b"".join(distinct), dtype="<u4")
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        starts = np.cumsum(lengths) - lengths
        # The end id stands in the word sequence as one more word after each text.
        codes = np.full(len(coded) + len(texts), len(distinct) - 1, dtype=np.int64)
        ends = np.cumsum(per_text + 1) - 1
        is_word = np.ones(len(codes), dtype=bool)
        is_word[ends] = False
        codes[is_word] = coded.indices.to_numpy(zero_copy_only=False)
        n = lengths[codes]
        after = np.cumsum(n)
        ids = flat[np.repeat(starts[codes] - (after - n), n) + np.arange(int(n.sum()))]
        return ids, np.diff(after[ends], prepend=0)
